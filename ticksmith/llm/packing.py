"""Documents packed into training sequences of a fixed size, balanced by their attention cost.

A document costs a share for each of its tokens and a share for each pair of
them, so a sequence with one long document costs more than one with many short
ones. Documents are dealt out from the longest to the shortest, each to the
cheapest sequence that still has room for it (or, if it is longer than any,
is empty); where none has, the cheapest with any room takes a part. What is
left of a cut document waits for its turn.

Each task packs pools of documents as it reads them, so nothing is shuffled
and memory holds one pool. The sequences of a pool have room for exactly its
tokens: all are full but for a last few, whose sizes are powers of two and so
need no padding either.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the byte-level vocabulary expects texts to be split into words; never steps back, so long blanks are fine.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Tokens that a task gathers before it packs them: 16 MB.
POOL_TOKENS = 1 << 22


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then powers of two, with room for exactly so many tokens."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def assign(lengths: Sequence[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 512) -> list[tuple[int, int, int, int, int]]:
    """Where documents of these lengths go: (document, start, length, sequence, offset) for each piece.

    A piece of n tokens costs ``linear * n + quadratic * n * n``. Of equal
    lengths the first document goes first, of equal costs the first sequence.
    """
    room = sequence_sizes(sum(lengths), capacity)
    used, out = [0] * len(room), []
    # By free room: the sequences from the cheapest on, and the cost of the first.
    having: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    for sequence, free in enumerate(room):
        having[free].append((0.0, sequence))
    cheapest = np.array([x[0][0] if x else np.inf for x in having])
    waiting = [(-n, document, 0) for document, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        free = min(length, capacity) + int(np.argmin(cheapest[min(length, capacity) :]))
        if cheapest[free] == np.inf:
            free = 1 + int(np.argmin(cheapest[1:]))
        cost, sequence = heapq.heappop(having[free])
        cheapest[free] = having[free][0][0] if having[free] else np.inf
        taken = min(length, free)
        out.append((document, start, taken, sequence, used[sequence]))
        used[sequence] += taken
        if left := free - taken:
            heapq.heappush(having[left], (cost + linear * taken + quadratic * taken * taken, sequence))
            cheapest[left] = having[left][0][0]
        if length > taken:
            heapq.heappush(waiting, (taken - length, document, start + taken))
    return out


def _ranks(path: str | None) -> dict[bytes, int]:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_encoders: dict[int, tiktoken.Encoding] = {}


def _encoder(shared) -> tiktoken.Encoding:
    """The encoder of a broadcast vocabulary, built once in each worker process."""
    key, ranks = shared.value
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[key]


def packed(
    docs: DataFrame,
    ranks_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``capacity`` tokens.

    Returns (id_column, start, length, ids, doc_tokens, sequence_id, offset):
    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` counts its document's ids before it. A document's ids are those
    of its whole text and then ``end``; a null or empty text has ``end`` only.
    Control strings in a text are ordinary text. Rows are packed one by one,
    so null and repeated ids are fine; other columns are ignored. The ranks
    of the byte-level vocabulary are read here and sent to the executors;
    they default to the file in the folder named by TOKENIZER_DIR.
    """
    ranks = _ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((hash(frozenset(ranks.items())), ranks))
    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, kind)] + [
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType()) for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        # Numbers of this task's sequences; a task that runs again gives the same ones.
        first = TaskContext.get().partitionId() << 33
        names, pool, size = [], [], 0

        def sequences() -> pa.RecordBatch:
            pieces = assign([len(x) for x in pool], capacity)
            document, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
            ids = [pool[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            whole = np.array([len(x) for x in pool], dtype=np.int64)[document]
            columns = [start, length, pa.array(ids, pa.binary()), whole, sequence + first, offset]
            return pa.record_batch([pa.concat_arrays(names).take(pa.array(document)), *map(pa.array, columns)], schema.names)

        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py() or ""
                ids = np.append(encoder.encode_to_numpy(text, disallowed_special=()), end).astype("<u4")
                names.append(batch.column("id").slice(row, 1))
                pool.append(ids)
                size += len(ids)
                if size >= pool_tokens:
                    yield sequences()
                    first += len(sequence_sizes(size, capacity))
                    names, pool, size = [], [], 0
        if pool:
            yield sequences()

    rows = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    return rows.mapInArrow(pack, schema)
