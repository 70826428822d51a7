"""Toxicity by nearest labelled examples.

A bounded sample of labelled texts is indexed by the weights of all its terms:
TF-IDF, times how well the term tells toxic from other texts. Without this
factor the nearest examples are those on the same subject, toxic or not. A
text's score is the vote of its nearest examples by exact cosine, weighted by
similarity and by how common each label really is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.llm.words import Block, blocks, shingle_sets, word_hashes

#: Labelled texts of each label that are indexed.
EXAMPLES = 4000
NEAREST = 15
#: A term in one of so many examples, or in more, has its weights laid out for all examples.
COMMON = 20
#: Weight of the overall rate of toxic texts, an equal text's being 1.
PRIOR = 0.2
#: Scores that a task remembers, for texts that occur again.
REMEMBERED = 20_000

#: Letters, digits and all characters beyond ASCII make words.
MARKS = np.ones(256, dtype=bool)
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Index:
    """Labelled examples by term: of term i, ``examples[at[i]:at[i + 1]]`` in ascending order with their ``weights``."""

    terms: np.ndarray
    worth: np.ndarray
    at: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    blank: float
    rate: float

    @cached_property
    def common(self) -> dict[int, np.ndarray]:
        """The weights of common terms in each example."""
        rows = {}
        for term in np.flatnonzero(np.diff(self.at) * COMMON > len(self.ids)):
            own = slice(self.at[term], self.at[term + 1])
            rows[int(term)] = row = np.zeros(len(self.ids), dtype=self.weights.dtype)
            row[self.examples[own]] = self.weights[own]
        return rows

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine with a unit vector, and the cosines; ties go to the smaller position."""
        first, count = self.at[terms], self.at[terms + 1] - self.at[terms]
        rare = count * COMMON <= len(self.ids)
        first, count, own = first[rare], count[rare], weights[rare]
        place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        sums = np.bincount(self.examples[place], np.repeat(own, count) * self.weights[place], minlength=len(self.ids)).astype(float)
        for term, weight in zip(terms[~rare].tolist(), weights[~rare].tolist()):
            sums += self.common[term] * weight
        least = np.partition(sums, -k)[-k] if len(sums) > k else 0
        found = np.flatnonzero((sums >= least) & (sums > 0))
        found = found[np.lexsort((found, -sums[found]))[:k]]
        return found, sums[found]

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic votes, and the ids of the examples that voted.

        The labels' weights only settle the share. How far it counts against
        the overall rate depends on the similarities alone, so a rare label
        weighs as much as on a table whose rows are all indexed.
        """
        if not len(terms):
            return self.blank, []
        weights = (1 + np.log(counts)) * self.worth[terms]
        found, near = self.nearest(terms, weights / np.linalg.norm(weights))
        if not len(found):
            return self.rate, []
        near = near**2
        votes = near * self.votes[found]
        share = votes @ self.toxic[found] / votes.sum()
        return float((near.sum() * share + PRIOR * self.rate) / (near.sum() + PRIOR)), self.ids[found].tolist()


def _known(block: Block, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the positions in the sorted ``terms`` of those it holds, and how often."""
    words, at = word_hashes(block, MARKS)
    if len(terms):
        place = np.searchsorted(terms, words)
        place[place == len(terms)] = 0
        hit = np.flatnonzero(terms[place] == words)
    else:
        place, hit = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    cut = np.searchsorted(hit, at)
    for a, b in zip(cut[:-1], cut[1:]):
        yield np.unique(place[hit[a:b]], return_counts=True)


def _separate(sample: pa.Table) -> Iterator[np.ndarray]:
    """The distinct terms of each text. Texts with the same smallest shingle, as near copies mostly have, count once."""
    seen: set[int] = set()
    for batch in sample.to_batches():
        for block in blocks(batch.column("text")):
            words, at = word_hashes(block, MARKS)
            for a, b, shingles in zip(at[:-1], at[1:], shingle_sets(block, 3)):
                first = int(shingles[0]) if len(shingles) else -1
                if first not in seen:
                    seen.add(first)
                    yield np.unique(words[a:b])


def fit(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", examples: int = EXAMPLES,
) -> Index:
    """Index labelled texts. ``learn`` says which rows of ``labels`` may be learnt from (all, if left out).

    At most ``examples`` texts of each label are taken, chosen by a hash of
    their id, so the index is bounded whatever the size of the tables; how
    often each term occurs is counted over all of ``docs``. Labels other than
    0 and 1, and null ids, are ignored. Without labelled texts the index is
    empty and every text scores 0.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    known = known.where(learn) if learn is not None else known
    known = known.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("toxic")).distinct()
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(examples) for y in (0, 1)]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Bounded by twice ``examples`` rows.
    sample = spark.createDataFrame(chosen[0].union(chosen[1]).collect(), "id long, toxic int")
    sample = rows.join(F.broadcast(sample), "id").toArrow()

    size, counts = {}, {}
    for y in (0, 1):
        own = list(_separate(sample.filter(pc.equal(sample.column("toxic"), y))))
        size[y] = len(own)
        counts[y] = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    terms = np.union1d(counts[0][0], counts[1][0])
    clean, toxic = np.zeros(len(terms)), np.zeros(len(terms))
    clean[np.searchsorted(terms, counts[0][0])] = counts[0][1]
    toxic[np.searchsorted(terms, counts[1][0])] = counts[1][1]
    n, with_term = size[0] + size[1], clean + toxic
    spread = with_term * (n - with_term) * size[0] * size[1]
    # Chi-squared with Yates's correction, as most terms are in a few texts only.
    apart = np.maximum(np.abs(toxic * size[0] - clean * size[1]) - n / 2, 0)
    total, held = _document_counts(rows, terms)
    worth = (np.log((total + 1) / (held + 1)) + 1) * (1 + n * apart**2 / np.maximum(spread, 1))
    return _indexed(sample, terms, worth, totals)


def _document_counts(rows: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            total += batch.num_rows
            for block in blocks(batch.column(0)):
                for own, _ in _known(block, terms):
                    held[own] += 1
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(some, len(terms))), pa.array(np.append(held[some], total))], ["term", "n"])

    # Bounded by the terms of the sample.
    found = rows.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return int(counts[-1]), counts[:-1]


def _indexed(sample: pa.Table, terms: np.ndarray, worth: np.ndarray, totals: dict[int, int]) -> Index:
    ids, toxic, rows, columns, values, blank = [], [], [], [], [], {0: 0, 1: 0}
    for batch in sample.sort_by("id").to_batches():
        own_ids, own_toxic = batch.column("id").to_pylist(), batch.column("toxic").to_pylist()
        for block in blocks(batch.column("text")):
            for i, (own, counts) in enumerate(_known(block, terms), block.first):
                if not len(own):
                    blank[own_toxic[i]] += 1
                    continue
                weights = (1 + np.log(counts)) * worth[own]
                rows.append(own)
                columns.append(np.full(len(own), len(ids), dtype=np.int32))
                values.append((weights / np.linalg.norm(weights)).astype(np.float32))
                ids.append(own_ids[i])
                toxic.append(own_toxic[i])
    rows, columns, values = (np.concatenate(x) if x else np.zeros(0, dtype=t) for x, t in ((rows, np.int64), (columns, np.int32), (values, np.float32)))
    order = np.lexsort((columns, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    toxic = np.array(toxic, dtype=int)
    taken = {y: max(1, int((toxic == y).sum()) + blank[y]) for y in (0, 1)}
    votes = np.array([totals.get(y, 0) / taken[y] for y in (0, 1)])
    rate = totals.get(1, 0) / max(1, sum(totals.values()))
    left = {y: votes[y] * blank[y] for y in (0, 1)}
    return Index(
        terms, worth, np.searchsorted(rows, np.arange(len(terms) + 1)), columns, values, np.array(ids, dtype=np.int64),
        toxic.astype(float), votes[toxic] / max(votes.max(), 1e-9) if len(toxic) else np.zeros(0), left[1] / max(1e-9, left[0] + left[1]), rate,
    )


def score(
    docs: DataFrame, index: Index, text_column: str = "text", score_column: str = "score", evidence_column: str = "evidence"
) -> DataFrame:
    """Add to each row how likely its text is toxic, 0 to 1, and the ids of the examples that voted.

    A text without any term of the examples, so also an empty or null one,
    scores as the labelled texts without words do. The names of the new columns must be free.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = shared.value, {}
        for batch in batches:
            out = []
            for block in blocks(batch.column(text_column)):
                for terms, counts in _known(block, own.terms):
                    key = hashlib.blake2b(terms.tobytes() + counts.tobytes(), digest_size=16).digest()
                    if key not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[key] = own.score(terms, counts)
                    out.append(known[key])
            added = [pa.array([x for x, _ in out], pa.float64()), pa.array([x for _, x in out], pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, score_column, evidence_column])

    schema = T.StructType([*docs.schema, T.StructField(score_column, T.DoubleType()), T.StructField(evidence_column, T.ArrayType(T.LongType()))])
    return docs.mapInArrow(scores, schema)
