"""Secrets in texts: known patterns, and strings that look random rather than written.

Two character models, one of random strings and one of ordinary identifiers,
hold how likely each character follows another. A long string without spaces is
reported if it is far likelier under the first. The models are trained from
labelled samples; character counts are gathered over all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of finds, in the order in which finds at one place are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that the character models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least log-likelihood ratio of a find, as natural logarithm for each character.
RATIO = 0.7

_PLACE = np.full(128, -1)
_PLACE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


def pattern_finds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the known patterns find; end is exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def labelled_samples(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(sample, random): values that follow a secret's name, keys and digests as random strings, other words as ordinary ones."""

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = text or ""
                finds = pattern_finds(text)
                own = [text[a:b] for a, kind, b in finds if kind]
                own += [m[2] for m in ASSIGN.finditer(text) if len(m[2]) >= 16]
                taken = {x for a, _, b in finds for x in CANDIDATE.findall(text[a:b])}
                plain = [x for x in re.findall(r"[A-Za-z0-9+/_=-]{8,}", text) if x not in taken and not HEX.search(x)]
                if own or plain:
                    yield pa.record_batch([pa.array(own + plain), pa.array([True] * len(own) + [False] * len(plain))], ["sample", "random"])

    return docs.select(F.col(text_column).cast("string")).mapInArrow(samples, "sample string, random boolean")


def _pairs(samples: list[str]) -> np.ndarray:
    codes = _PLACE[np.frombuffer(("\n".join(samples)).encode("ascii", "replace"), dtype=np.uint8) & 127]
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return np.bincount(codes[:-1][both] * len(LETTERS) + codes[1:][both], minlength=len(LETTERS) ** 2)


def train(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each pair of characters, random against ordinary.

    ``samples`` has (sample, random). Rows with nulls are left out; without
    samples of a label, its model is even over all characters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(LETTERS) ** 2), dtype=np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            texts = np.array(batch.column(0).to_pylist(), dtype=object)
            for y in (0, 1):
                counts[y] += _pairs(list(texts[label == bool(y)]))
        yield pa.record_batch([pa.array(np.repeat([0, 1], counts.shape[1])), pa.array(np.tile(np.arange(counts.shape[1]), 2)), pa.array(counts.ravel())], ["label", "pair", "n"])

    counted = samples.dropna().mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    size = len(LETTERS)
    counts = np.zeros((2, size * size))
    for label, pair, n in counted.collect():  # one row for each pair of characters at most
        counts[label, pair] = n
    counts = counts.reshape(2, size, size)
    even = counts.sum(axis=1, keepdims=True) + 1
    chances = (counts + 20 * even / even.sum(axis=2, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 20)
    return np.log(chances[1]) - np.log(chances[0])


def random_finds(text: str, model: np.ndarray, ratio: float = RATIO) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings that look random."""
    found = []
    for m in CANDIDATE.finditer(text):
        codes = _PLACE[np.frombuffer(m[0].encode(), dtype=np.uint8)]
        if model[codes[:-1], codes[1:]].mean() >= ratio:
            found.append((m.start(), 3, m.end()))
    return found


def scan(docs: DataFrame, model: np.ndarray, text_column: str = "text", finds_column: str = "finds") -> DataFrame:
    """Add to each row the finds in its text: (kind, start, end) in code points, end exclusive, by start and kind.

    What the models add doesn't overlap a pattern's find. Null counts as an
    empty text. The new column's name must be free.
    """
    find = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    def finds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out = []
            for text in batch.column(text_column):
                text = text.as_py() or ""
                known = pattern_finds(text)
                added = [x for x in random_finds(text, model) if all(x[2] <= a or b <= x[0] for a, _, b in known)]
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + added)])
            yield pa.record_batch([*batch.columns, pa.array(out, kind)], [*batch.schema.names, finds_column])

    return docs.mapInArrow(finds, T.StructType([*docs.schema, T.StructField(finds_column, T.ArrayType(find))]))
