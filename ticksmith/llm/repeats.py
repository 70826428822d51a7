"""Long byte strings that occur earlier in a corpus, and texts without them.

Every window of ``length`` bytes is filed under its smallest seed, a hash of a
few bytes, so equal windows are filed together whatever stands around them.
The windows of a text that share a seed form a slice. A slice that occurs
earlier as a whole is a repeat, which its hash shows without moving any text.
Only different slices around the same seed go on with their bytes, filed
under a longer string that their windows have in common, so that a line that
very many texts hold doesn't bring them all together. Spark's external sort
puts them in order, and each window that the sorted run has already shown is a
repeat of an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm.store import keep
from ticksmith.llm.words import Block, blocks, gram_hashes, span_hashes

LENGTH = 100
SEED = 20
#: Windows are filed together if their seed lies at one of so many neighbouring offsets.
NEAR = 27
_PLACE = np.uint64((1 << 28) - 1)


def seeds(block: Block, length: int, seed: int = SEED) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, hash, place, first, last): the chosen seeds of each text and the windows' starts that are filed under each."""
    hashes = gram_hashes(block.data, seed)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - seed + 1, 1
    while width < span and len(least):
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    chosen = (least & _PLACE).astype(np.int64)
    for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
        own = chosen[a : max(a, b - length + 1)]
        if len(own):
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            yield block.first + i, hashes[own[first]].view(np.int64), own[first] - a, first, np.append(first[1:], len(own)) - 1


def _places(length: int):
    """The slices of each text by seed and hash; slices that occur earlier in the same text are joined to runs without a hash."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = []
                for row, seed, _, first, last in seeds(block, length):
                    found.append((np.full(len(seed), row), seed, first, last))
                if not found:
                    continue
                row, seed, first, last = (np.concatenate(x) for x in zip(*found))
                base = block.offsets[row - block.first]
                whole = span_hashes(block.data, base + first, base + last + length).view(np.int64)
                order = np.lexsort((first, whole, row))
                again = np.zeros(len(row), dtype=bool)
                again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
                repeat = np.flatnonzero(again)
                apart = (row[repeat[1:]] != row[repeat[:-1]]) | (first[repeat[1:]] > last[repeat[:-1]] + length)
                opens, closes = repeat[np.concatenate(([True], apart))[: len(repeat)]], repeat[np.concatenate((apart, [True]))[: len(repeat)]]
                new = np.flatnonzero(~again)
                columns = [
                    pa.array(np.concatenate((seed[new], whole[opens]))),
                    batch.column("id").take(pa.array(np.concatenate((row[new], row[opens])))),
                    pa.array(np.concatenate((first[new], first[opens])).astype(np.int32)),
                    pa.array(np.concatenate((last[new], last[closes])).astype(np.int32)),
                    pa.array(np.concatenate((whole[new], whole[opens])), mask=np.arange(len(new) + len(opens)) >= len(new)),
                ]
                yield pa.record_batch(columns, ["seed", "id", "first", "last", "whole"])

    return places


def _slices(length: int):
    """The bytes of the wanted slices, filed under what their windows have in common."""

    near = min(NEAR, length // 2)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("firsts")
            for block in blocks(batch.column("text")):
                for row, _, place, first, last in seeds(block, length):
                    asked = np.isin(first, np.array(wanted[row].as_py() or [], dtype=np.int64))
                    if not asked.any():
                        continue
                    place, first, last = place[asked], first[asked], last[asked]
                    text = block.data[block.offsets[row - block.first] : block.offsets[row - block.first + 1]]
                    for offset in range(0, length, near):
                        low, high = np.maximum(first, place - offset - near + 1), np.minimum(last, place - offset)
                        some = np.flatnonzero(low <= high)
                        if len(some):
                            low, high, common = low[some], high[some], place[some] - offset
                            yield pa.record_batch(
                                [
                                    pa.array(span_hashes(text, common, common - near + 1 + length).view(np.int64)),
                                    batch.column("id").take(pa.array(np.full(len(some), row))),
                                    pa.array(low.astype(np.int32)),
                                    pa.array([text[a : b + length].tobytes() for a, b in zip(low, high)], pa.binary()),
                                ],
                                ["seed", "id", "first", "bytes"],
                            )

    return slices


def _repeated(length: int):
    """Runs of windows that came before, from places sorted by seed, id and position."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, windows, whole = None, set(), set()
        for batch in batches:
            out = []
            for seed, id_, first, text in zip(*(c.to_pylist() for c in batch.columns)):
                if seed != last:
                    last, windows, whole = seed, set(), set()
                count = len(text) - length + 1
                if text in whole:
                    out.append((id_, first, first + count - 1 + length))
                    continue
                whole.add(text)
                for i in range(count):
                    window = text[i : i + length]
                    if window in windows:
                        if out and out[-1][0] == id_ and first + i <= out[-1][2] and out[-1][1] <= first + i:
                            out[-1] = (id_, out[-1][1], max(out[-1][2], first + i + length))
                        else:
                            out.append((id_, first + i, first + i + length))
                    else:
                        windows.add(window)
            if out:
                yield pa.record_batch([pa.array(c, t) for t, c in zip((pa.int64(), pa.int64(), pa.int64()), zip(*out))], ["id", "start", "end"])

    return repeated


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_bytes, n_removed, n_spans, kept): each text without the bytes of strings that start earlier.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a text with a smaller id, or earlier in the same text. ``kept`` is what is
    left, in UTF-8 bytes. A null text is empty. Ids must be whole numbers
    without repeats; rows with a null id are kept as they are.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    places = rows.where("id is not null").mapInArrow(_places(length), "seed long, id long, first int, last int, whole long")
    by_seed = Window.partitionBy("seed")
    places = places.withColumn("prior", F.lag("whole").over(by_seed.orderBy("whole", "id", "first")))
    places = places.withColumn("others", F.min("whole").over(by_seed) != F.max("whole").over(by_seed))
    known = F.col("whole").isNull() | F.coalesce(F.col("prior") == F.col("whole"), F.lit(False))
    run = F.struct(F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"))
    found = places.where(known | F.col("others")).groupBy("id").agg(
        F.collect_list(F.when(~known, F.col("first"))).alias("firsts"), F.collect_list(F.when(known, run)).alias("runs")
    )
    found = keep(found, "repeats")
    # Both joins deal out the texts in the same way, so Spark moves them once.
    slices = rows.join(found.select("id", "firsts"), "id", "left").mapInArrow(_slices(length), "seed long, id long, first int, bytes binary")
    ordered = slices.repartition("seed").sortWithinPartitions("seed", "id", "first")
    spans = ordered.mapInArrow(_repeated(length), "id long, start long, end long")
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("more"))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    marked = rows.join(found.select("id", "runs"), "id", "left").join(spans, "id", "left").select(
        "id", "text", F.array_sort(F.concat(F.coalesce("runs", nothing), F.coalesce("more", nothing))).alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py().encode()
                kept, at, removed, runs = [], 0, 0, 0
                for span in own.as_py() or []:
                    if span["start"] > at or not runs:
                        kept.append(text[at : span["start"]])
                        runs += 1
                        at = span["start"]
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                kept.append(text[at:])
                out.append((len(text), removed, runs, b"".join(kept)))
            columns = zip((pa.int64(), pa.int64(), pa.int64(), pa.binary()), zip(*out)) if out else []
            if out:
                yield pa.record_batch([batch.column("id"), *(pa.array(c, t) for t, c in columns)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
