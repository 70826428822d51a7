"""Katz backoff bigram model over whole texts.

Bigram counts are discounted by Good-Turing, and what this frees in a context
goes to the words not seen after it, in proportion to their unigram chance, by
a weight that makes all chances of the context sum to one. Every word has its
own bigrams, however rare it is; all words that training never saw count as one
more word.

A text's score is what it would be if none of its bigrams had been seen, plus a
gain for each one that was. Both parts lie in one table by word and bigram.
Those that make up at least a given share of all tokens are also sent to every
task, which spares looking them up and changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm.store import keep
from ticksmith.llm.words import blocks, mixed, word_hashes

#: Words and bigrams of at least this share of all tokens are known to every task: at most five million of each.
SHARE = 2e-7
#: Counts above this aren't discounted.
TRUSTED = 5
#: Words are numbered from 1 if every task knows them; others have their hash with the highest bit set, so a negative number.
HIGHEST = np.uint64(1 << 63)
#: The end of a text among the word hashes, and the start of a text among the numbers.
END, START = np.uint64(0x454E44) | HIGHEST, 0
#: Kinds of rows that a scored text gives: 0 to 3 for its tokens, known tokens, base score and what the model adds to it
#: as far as they need no table, and one for each bigram and word to look up.
PAIR, WORD = 4, 5
ROWS_AT_ONCE = 200_000
#: Tokens whose bigrams are counted at once.
TOKENS_AT_ONCE = 2 << 20


@dataclass
class Known:
    """What every task knows of a model: the frequent words by hash, and the gains of the frequent bigrams by key."""

    words: np.ndarray
    chance_log: np.ndarray | None = None
    backoff_log: np.ndarray | None = None
    pairs: np.ndarray | None = None
    gains: np.ndarray | None = None

    def numbers(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return words.view(np.int64)
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == words, at + 1, words.view(np.int64))


@dataclass
class Katz:
    """A trained model over ``tokens`` tokens of ``types`` words.

    ``table`` has (key, n, value): for a bigram its count and its gain, and for
    a word that isn't in ``known`` its count and its backoff weight (log10).
    """

    table: DataFrame
    known: Known
    tokens: int
    types: int

    @property
    def unit(self) -> float:
        """What a smoothed unigram count is divided by."""
        return self.tokens + 0.5 * (self.types + 1)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes and one end) of each text."""
    for block in blocks(column):
        words, at = word_hashes(block)
        words = words | HIGHEST
        for row, (a, b) in enumerate(zip(at[:-1], at[1:]), block.first):
            yield row, np.append(words[a:b], END)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each bigram of numbered words."""
    hashed = mixed(first.view(np.uint64) + mixed(second.view(np.uint64))) | HIGHEST
    return np.where((first >= 0) & (second >= 0), first << 32 | second, hashed.view(np.int64))


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _held(batches):
        key, n = np.unique(words, return_counts=True)
        yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of whole texts, many at once."""
    held, size = [], 0
    for batch in batches:
        for _, words in _tokens(batch.column("text")):
            held.append(words)
            size += len(words)
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def train(docs: DataFrame, text_column: str = "text", share: float = SHARE) -> Katz:
    """Count all texts of ``docs`` and fit the model. A null text is an empty one; it still has an end."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"))
    spark = docs.sparkSession
    unigrams = keep(rows.mapInArrow(_counted_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "unigrams")
    tokens, types = unigrams.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = F.col("n") >= max(2, share * tokens)
    # At most 1 / share rows, and the end of a text.
    common = unigrams.where(often | (F.col("key") == int(END.view(np.int64)))).toArrow()
    words, counts = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(words)
    known = Known(words[order])
    model = Katz(unigrams, known, tokens, types)
    known.chance_log = np.log10((np.concatenate(([0], counts[order])) + 0.5) / model.unit)

    shared = spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _held(batches):
            second = shared.value.numbers(words)
            first = np.concatenate(([START], np.where(words[:-1] == END, START, second[:-1])))
            _, at, n = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(first[at]), pa.array(second[at]), pa.array(n)], ["a", "b", "n"])

    pairs = keep(rows.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "bigrams")
    of_count = {n: k for n, k in pairs.where(F.col("n") <= TRUSTED + 1).groupBy("n").count().collect()}
    discounts = good_turing(of_count)

    # Each token stands in one bigram as its second word, so these add up to the word's own count.
    numbered = spark.createDataFrame(pa.table({"b": np.arange(1, len(words) + 1), "c": counts[order]}), "b long, c long")
    followed = pairs.where("b >= 0").join(F.broadcast(numbered), "b").select("a", "b", "n", "c")
    followed = followed.union(pairs.where("b < 0").select("a", "b", "n", F.sum("n").over(Window.partitionBy("b")).alias("c")))
    kept = F.col("n") * F.element_at(F.array(*map(F.lit, [*discounts[1:].tolist(), 1.0])), F.least("n", F.lit(TRUSTED + 1)).cast("int"))
    followed = followed.select("a", "b", "n", kept.alias("kept"), ((F.col("c") + 0.5) / model.unit).alias("chance"))
    contexts = keep(_contexts(followed, 0.5 / model.unit), "contexts")

    frequent = contexts.where("a >= 0")
    of_frequent = frequent.toArrow()
    known.backoff_log = np.zeros(len(words) + 1)
    known.backoff_log[of_frequent.column("a").to_numpy()] = of_frequent.column("backoff").to_numpy()
    gain = F.log10(F.col("kept") / F.col("total")) - F.col("backoff") - F.log10("chance")
    seen = followed.where("a >= 0").join(F.broadcast(frequent.drop("n")), "a").select("a", "b", "n", gain.alias("value"))
    seen = seen.union(followed.where("a < 0").join(contexts.where("a < 0").drop("n"), "a").select("a", "b", "n", gain))
    model.table = keep(seen.mapInArrow(_keyed, "key long, n long, value double").union(contexts.where("a < 0").select("a", "n", "backoff")), "gains")
    # Words in the table are rarer than that.
    gains = model.table.where(often).toArrow()
    order = np.argsort(gains.column("key").to_numpy())
    known.pairs, known.gains = gains.column("key").to_numpy()[order], gains.column("value").to_numpy()[order]
    return model


def _contexts(followed: DataFrame, unseen: float) -> DataFrame:
    """(a, n, total, backoff): each word's count as a context, what its counts are divided by, and the log10 weight of words not seen after it."""
    sums = followed.groupBy("a").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("chance").alias("chance"))
    # A context without discounts still leaves something for new words.
    total = F.when(F.col("kept") > F.col("n") - 1e-6, F.col("n") + 1).otherwise(F.col("n")).cast("double")
    # Words unknown to the model are never seen, so their chance is always left.
    left = F.greatest(1 - F.col("chance"), F.lit(unseen))
    return sums.withColumn("total", total).select("a", "n", "total", F.log10((1 - F.col("kept") / F.col("total")) / left).alias("backoff"))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pair_keys(batch.column("a").to_numpy(), batch.column("b").to_numpy())
        yield pa.record_batch([pa.array(keys), batch.column("n"), batch.column("value")], ["key", "n", "value"])


def good_turing(of_count: dict[int, int], trusted: int = TRUSTED) -> np.ndarray:
    """Discount factors by count, at 0 the one for counts above ``trusted``; 1 where the counts don't allow one."""
    out, first = np.ones(trusted + 1), of_count.get(1, 0)
    last = (trusted + 1) * of_count.get(trusted + 1, 0) / first if first else 1
    for r in range(1, trusted + 1):
        here, above = of_count.get(r, 0), of_count.get(r + 1, 0)
        if here and above and last < 1:
            ratio = ((r + 1) * above / (r * here) - last) / (1 - last)
            out[r] = ratio if 0 < ratio <= 1 else 1
    return out


def score(docs: DataFrame, model: Katz, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_tokens, n_known, base_score, score) of each text.

    n_known counts tokens seen in training. Both scores are log10 chances of
    the whole text: base_score by smoothed unigrams, score by the model. Rows
    are told apart by id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.known)
    unseen = float(np.log10(0.5 / model.unit))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the frequent words and bigrams of a text give, and a row for each that must be looked up."""
        own = shared.value
        for batch in batches:
            ids, found, size = batch.column("id"), [], 0
            for i, words in _tokens(batch.column("text")):
                numbers = own.numbers(words)
                pairs, times = np.unique(pair_keys(np.concatenate(([START], numbers[:-1])), numbers), return_counts=True)
                at = np.searchsorted(own.pairs, pairs)
                at[at == len(own.pairs)] = 0
                frequent = own.pairs[at] == pairs if len(own.pairs) else np.zeros(len(pairs), dtype=bool)
                common = numbers[numbers >= 0]
                rare, rare_times = np.unique(numbers[numbers < 0], return_counts=True)
                base = own.chance_log[common].sum() + unseen * (len(words) - len(common))
                value = own.backoff_log[START] + own.backoff_log[common].sum() + times[frequent] @ own.gains[at[frequent]]
                # What needs no table comes in rows of its own kinds; their key only spreads them.
                kind = np.concatenate((range(4), np.full((~frequent).sum(), PAIR), np.full(len(rare), WORD)))
                key = np.concatenate((np.full(4, i), pairs[~frequent], rare))
                found.append((np.full(len(key), i), key, kind, np.concatenate(((len(words), len(common), base, value), times[~frequent], rare_times))))
                size += len(key)
                if size >= ROWS_AT_ONCE:
                    yield _looked_for(ids, found)
                    found, size = [], 0
            if found:
                yield _looked_for(ids, found)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    asked = rows.mapInArrow(read, f"id {kind}, key long, kind long, times double")
    answered = asked.join(model.table, "key", "left")

    def summed(of: int, looked_up: Column) -> Column:
        return F.sum(F.when(F.col("kind") == of, F.col("times")).when(F.col("n").isNotNull(), looked_up).otherwise(0.0))

    word = F.col("kind") == WORD
    sums = answered.groupBy(F.col("id").alias(id_column)).agg(
        summed(0, F.lit(0.0)).cast("long").alias("n_tokens"),
        summed(1, F.when(word, F.col("times")).otherwise(0.0)).cast("long").alias("n_known"),
        summed(2, F.when(word, F.col("times") * F.log10(2 * F.col("n") + 1)).otherwise(0.0)).alias("base_score"),
        summed(3, F.when(F.col("kind") >= PAIR, F.col("times") * F.col("value")).otherwise(0.0)).alias("more"),
    )
    return sums.select(id_column, "n_tokens", "n_known", "base_score", (F.col("base_score") + F.col("more")).alias("score"))


def _looked_for(ids: pa.Array, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    row, *columns = (np.concatenate(x) for x in zip(*found))
    return pa.record_batch([ids.take(pa.array(row)), *map(pa.array, columns)], ["id", "key", "kind", "times"])
