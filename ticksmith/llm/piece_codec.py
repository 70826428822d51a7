"""SentencePiece BPE encoding and decoding by suffix-array matching.

The words of a batch that haven't been met before are joined into one text,
whose suffixes are sorted. Binary search finds the range of suffixes that start
with each piece, so every place where every piece occurs. Sorted by position,
these places are the edges of a graph, and one walk from left to right settles
the encoding: of all pieces that end at a position, exactly one can follow the
piece before it in a byte-pair encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticksmith.llm.words import blocks

SPACE = "▁"
#: Characters that are indexed at once, and words and pairs that a task remembers.
INDEXED = 1 << 17
REMEMBERED = 800_000
#: Bytes of texts that are encoded together.
TEXT_BYTES = 1 << 20
#: A piece spans at most so many characters.
LONGEST = 16


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece BPE model."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.ranks = {self.pieces[i]: own.get_score(i) for i in plain}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.long = np.array([i for i in plain if len(self.pieces[i]) > 1])
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or max(map(len, self.ids)) > LONGEST:
            raise ValueError("pieces that go on after a space, or of over 16 characters, aren't supported")
        self.points = np.zeros((len(self.long), LONGEST), dtype=np.uint32)
        for row, i in enumerate(self.long):
            self.points[row, : len(self.pieces[i])] = [ord(c) for c in self.pieces[i]]
        raw = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.raw = [raw.get(i, self.pieces[i].replace(SPACE, " ").encode()) if i in raw or self.pieces[i] in self.ids else b"" for i in range(len(self.pieces))]
        self.words: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}
        # Pieces by id, and after them the letters that are no piece; 0, the unknown piece, stands for the start of a word.
        self.names, self.numbers = list(self.pieces), dict(self.ids)
        self.sizes = [len(x) for x in self.names]
        self.lengths = np.array(self.sizes)
        self.splits: dict[str, tuple[str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """A short text by the definition of byte-pair encoding: join the best pair until none is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts that were joined last when the piece came about."""
        if (known := self.splits.get(piece)) is None:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.ranks.get(x + y, -np.inf) for x, y in zip(parts, parts[1:])]
                at = ranks.index(max(ranks))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.splits[piece] = (parts[0], parts[1])
        return known

    def _can_follow(self, a: str, b: str) -> bool:
        """Whether pieces ``a`` and ``b`` stay apart when their joint text is encoded.

        Undoing the joins inside both, the latest first, shows every pair of
        parts that ever met at the border. They stay apart unless some such
        pair would have been joined before one of the two grew.
        """
        if not a or a[-1] == SPACE:  # runs of spaces all have the same rank
            return self.merged(a + b) == ([a, b] if a else [b])
        ranks, until, right = self.ranks, -np.inf, False
        while True:
            joined = ranks.get(a + b)
            if joined is not None and (joined > until or joined == until and right):
                return False
            x, y = (ranks[a] if len(a) > 1 else np.inf), (ranks[b] if len(b) > 1 else np.inf)
            if x == y == np.inf:
                return True
            right = y <= x
            if right:
                until, b = y, self._halves(b)[0]
            else:
                until, a = x, self._halves(a)[1]

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece id) of every occurrence of every piece of two characters or more, by start."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = np.unique(points[points > 0])
        kind = np.dtype("u1") if len(letters) < 255 else np.dtype(">u2") if len(letters) < 65535 else np.dtype(">u4")
        top = np.iinfo(kind).max
        codes = np.zeros(len(points) + LONGEST, dtype=kind)
        codes[: len(points)] = np.where(points > 0, np.searchsorted(letters, points) + 1, 0)
        width = LONGEST * kind.itemsize
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, LONGEST)[: len(points)]).view(np.uint8).reshape(len(points), width)
        keys = rows.view(">u8").astype(np.uint64)
        order = np.lexsort(keys.T[::-1])
        suffixes = np.ascontiguousarray(rows[order]).view(f"S{width}").ravel()
        place = np.searchsorted(letters, self.points)
        place[place == len(letters)] = 0
        found = np.flatnonzero(((letters[place] == self.points) | (self.points == 0)).all(axis=1)) if len(letters) else np.zeros(0, dtype=np.int64)
        used = self.points[found] > 0
        low = np.ascontiguousarray(np.where(used, place[found] + 1, 0).astype(kind))
        high = np.ascontiguousarray(np.where(used, place[found] + 1, top).astype(kind))
        first = np.searchsorted(suffixes, low.view(f"S{width}").ravel(), side="left")
        last = np.searchsorted(suffixes, high.view(f"S{width}").ravel(), side="right")
        counts = last - first
        piece = np.repeat(self.long[found], counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = order[np.repeat(first, counts) + within]
        by_start = np.argsort(start, kind="stable")
        return start[by_start], piece[by_start]

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        text = "\0".join(words)
        starts, pieces = self._edges(text)
        bases = np.cumsum([0] + [len(w) + 1 for w in words])
        cut = np.searchsorted(starts, bases)
        starts = starts - np.repeat(bases[:-1], np.diff(cut))
        ends, starts, pieces, cut = (starts + self.lengths[pieces]).tolist(), starts.tolist(), pieces.tolist(), cut.tolist()
        if len(self.follows) >= 4 * REMEMBERED:
            self.follows.clear()
        names, sizes, follows, numbers = self.names, self.sizes, self.follows, self.numbers
        for word, a, b in zip(words, cut[:-1], cut[1:]):
            # The piece that ends at each position. Where no longer one can, it is the letter before.
            last = [-1] * (len(word) + 1)
            last[0] = 0
            for i, end, piece in zip(starts[a:b], ends[a:b], pieces[a:b]):
                if last[end] < 0:
                    before = last[i]
                    if before < 0:
                        before = last[i] = numbers.get(word[i - 1]) or self._number(word[i - 1])
                    pair = before << 32 | piece
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self._can_follow(names[before] if i else "", names[piece])
                    if fits:
                        last[end] = piece
            out, i = [], len(word)
            while i:
                piece = last[i]
                if piece < 0:
                    piece = numbers.get(word[i - 1]) or self._number(word[i - 1])
                out.append(piece)
                i -= sizes[piece]
            out.reverse()
            if out and max(out) >= len(self.pieces):
                out = [x for piece in out for x in ([piece] if piece < len(self.pieces) else map(self.bytes.__getitem__, names[piece].encode("utf-8", "replace")))]
            self.words[word] = array("i", out).tobytes()

    def _number(self, letter: str) -> int:
        """A number for a letter that is no piece."""
        self.names.append(letter)
        self.sizes.append(1)
        self.numbers[letter] = len(self.names) - 1
        return self.numbers[letter]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        cut = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        new, held = [], 0
        for word in dict.fromkeys(w for words in cut for w in words if w not in self.words):
            new.append(word)
            held += len(word) + 1
            if held >= INDEXED:
                self._learn(new)
                new, held = [], 0
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that aren't UTF-8 give replacement characters."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


_codecs: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """The codec of a broadcast model, built once in each worker process."""
    if model.value[0] not in _codecs:
        _codecs.clear()
        _codecs[model.value[0]] = PieceCodec(model.value[1])
    return _codecs[model.value[0]]


def encoded(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text", ids_column: str = "piece_ids", restored_column: str = "restored"
) -> DataFrame:
    """Add to each row the token ids of its text, and whether decoding them gives the text back.

    The model file is read here and sent to the executors; it defaults to the
    32k BPE model in the folder named by TOKENIZER_DIR. A null or empty text
    has no ids. A text that holds the model's own space mark is encoded like
    one with spaces, so it isn't restored. The new columns' names must be free.
    """
    model = _model(model_path)
    shared = docs.sparkSession.sparkContext.broadcast((hash(model), model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for block in blocks(batch.column(text_column), TEXT_BYTES):
                part = batch.slice(block.first, len(block.offsets) - 1)
                texts = [t or "" for t in part.column(text_column).to_pylist()]
                ids = codec.encode(texts)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                same = pa.array([codec.decode(x) == t for x, t in zip(ids, texts)])
                yield pa.record_batch([*part.columns, lists, same], [*part.schema.names, ids_column, restored_column])

    added = [T.StructField(ids_column, T.ArrayType(T.IntegerType())), T.StructField(restored_column, T.BooleanType())]
    return docs.mapInArrow(encode, T.StructType([*docs.schema, *added]))


def decoded(rows: DataFrame, model_path: str | None = None, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """Add to each row the text of its token ids; null ids give an empty text."""
    model = _model(model_path)
    shared = rows.sparkSession.sparkContext.broadcast((hash(model), model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            texts = [codec.decode(np.array(x or [], dtype=np.int32)) for x in batch.column(ids_column).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(text_column, T.StringType())]))
