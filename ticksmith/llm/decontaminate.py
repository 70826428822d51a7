"""Benchmark passages in documents, found by winnowed fingerprints.

A window is a run of ``span`` consecutive words of a benchmark item. The hash
of every k words in a row is a candidate fingerprint, and of each group of
neighbouring candidates that fit into a window the smallest is kept. A window
that occurs in a document keeps the same smallest hash there, so joining the
kept hashes of both sides misses no window. Documents that share one are then
aligned with the item, and each alignment is extended to the words in which
both agree.

All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ticksmith.llm.store import keep

UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
#: Words in a fingerprint.
GRAM = 5


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, SMALL), BETWEEN), "")


def numbers(words: Column) -> Column:
    """A number for each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def grams(words: Column, size: int) -> Column:
    """The hash of each ``size`` words in a row, given the words' numbers."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + j) for j in range(size)]),
    )
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def smallest(hashes: Column, group: int) -> Column:
    """The smallest of each ``group`` neighbouring hashes, without repeats."""
    if group == 1:
        return F.array_distinct(hashes)
    return F.array_distinct(F.transform(hashes, lambda h, i: F.least(h, *[F.get(hashes, i + j) for j in range(1, group)])))


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", span: int = SPAN,
) -> DataFrame:
    """For each document how much of it repeats the benchmark.

    Returns (id_column, n_words, n_hit, items) for each row of ``docs``: its
    words, those inside any window that an item has too, and the ids of these
    items as text in order. An item of fewer words than ``span`` is a window
    of its own. Null texts have no words and items without words match
    nothing; items with a null id hit words, but aren't listed. Other columns
    are ignored. Rows are told apart by id, so of rows that repeat an id the
    hits are counted together.
    """
    benchmark = keep(
        items.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(item_text_column)).alias("item_words"))
        .where(F.size("item_words") > 0)
        .select(F.monotonically_increasing_id().alias("no"), "item", "item_words", F.least(F.size("item_words"), F.lit(span)).alias("need")),
        "benchmark",
    )
    # At most ``span`` values: the lengths of windows.
    needs = sorted(r[0] for r in benchmark.select("need").distinct().collect())
    size_of = {n: min(GRAM, n) if n == span else n for n in needs}
    none = F.array().cast("array<bigint>")

    def fingerprints(rows: DataFrame, words: str) -> DataFrame:
        """Add ``marks_n``, the kept hashes for windows of n words. Each step is a column of its own, so none is computed twice."""
        rows = rows.withColumn("numbers", numbers(F.col(words)))
        rows = rows.select("*", *[grams(F.col("numbers"), size_of[n]).alias(f"grams_{n}") for n in needs])
        return rows.select("*", *[smallest(F.col(f"grams_{n}"), n - size_of[n] + 1).alias(f"marks_{n}") for n in needs])

    read = docs.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    all_marks = [F.col(f"marks_{n}") for n in needs] or [none]
    marked = keep(
        fingerprints(read, "words").select("id", F.size("words").alias("n_words"), (F.concat(*all_marks) if len(all_marks) > 1 else all_marks[0]).alias("marks")),
        "marks",
    )
    own_marks = none
    for n in needs:
        own_marks = F.when(F.col("need") == n, F.col(f"marks_{n}")).otherwise(own_marks)
    known = keep(fingerprints(benchmark, "item_words").select(F.explode(own_marks).alias("mark")).distinct(), "fingerprints")
    suspects = keep(marked.select("id", F.explode("marks").alias("mark")).join(known, "mark").select("id").distinct(), "suspects")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(suspects, "id")
    texts = keep(texts.select("id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words")), "texts")
    no_places = F.array().cast("array<struct<mark:bigint,at:int>>")
    places = {n: F.transform(F.col(f"grams_{n}"), lambda h, i: F.struct(h.alias("mark"), i.alias("at"))) for n in needs}
    all_places = F.concat(no_places, *places.values())
    item_places = no_places
    for n in needs:
        item_places = F.when(F.col("need") == n, places[n]).otherwise(item_places)
    item_places = fingerprints(benchmark, "item_words").select("no", F.inline(item_places)).join(known, "mark")
    item_places = keep(item_places.withColumnRenamed("at", "item_at"), "places")
    aligned = (
        fingerprints(texts, "words").select("row", F.inline(all_places)).join(item_places, "mark").select("row", "no", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    )
    agree = (
        aligned.join(texts, "row")
        .join(benchmark, "no")
        .select(
            "row", "id", "no", "item", "need", "shift",
            F.explode(
                F.filter(
                    F.sequence(F.greatest(F.lit(0), -F.col("shift")), F.least(F.size("item_words"), F.size("words") - F.col("shift")) - 1),
                    lambda j: F.get("item_words", j) == F.get("words", F.col("shift") + j),
                )
            ).alias("j"),
        )
    )
    run = Window.partitionBy("row", "no", "shift")
    runs = agree.withColumn("run", F.col("j") - F.row_number().over(run.orderBy("j")))
    runs = runs.groupBy("row", "id", "no", "item", "need", "shift", "run").agg(F.min("j").alias("low"), F.count(F.lit(1)).alias("length"))
    spans = runs.where("length >= need").select("row", "id", "item", (F.col("shift") + F.col("low")).alias("start"), "length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = spans.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = fresh.groupBy("id").agg(
        F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    return marked.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
