"""Spelling variants: rare words that differ by one letter from a common one.

Words are compared by asymmetric chunks. The shorter word of a pair gives two
disjoint chunks, its halves; the other gives the pieces of the same length that
lie where a half would be, or one place further. A single edit leaves one half
intact, so near words always share such a piece. As many words begin or end
alike, a chunk is joined together with a part of the other half: the edit
leaves either the front or the back of that half alone too. So words meet only
if about three quarters of their letters agree, and a common beginning or
ending doesn't pair all the words that have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.components import tree_roots
from ticksmith.llm.store import keep

#: Letters of words: A to Z and the accented Latin ones.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts and how often each occurs, A-Z lower-cased.

    A word is an unbroken run of letters. Those of fewer than ``min_length``
    letters or ``min_count`` occurrences are left out. Null and empty texts
    have no words; repeated rows count again.
    """
    # A run shorter than min_length matches at none of its letters, a longer one as a whole.
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _pieces(word: Column, length: Column, whole: Column) -> Column:
    """What may be left intact of a word of ``length`` letters by an edit that made ``whole`` letters of it.

    The halves are cut in two again; each entry is all but one of the four
    parts, so one half and a part of the other, with the place of the gap.
    """
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((length - half) / 2)).cast("int"), length]
    gap = lambda i: F.xxhash64(F.lit(i), length, F.substr(word, F.lit(1), cuts[i]), F.substr(word, whole - length + cuts[i + 1] + 1))
    return F.array(*map(gap, range(4)))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each pair of words that differ by one inserted, deleted or replaced letter, both ways round."""
    length = F.char_length("word")
    chunks = counts.select("word", "n", F.explode(_pieces(F.col("word"), length, length)).alias("key"))
    pieces = F.concat(_pieces(F.col("word"), length, length), _pieces(F.col("word"), length - 1, length))
    grams = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(pieces).alias("key"))
    longer = F.char_length("other") > length
    pairs = chunks.join(grams, "key").where((longer | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
    # A double letter may be the edited one in two ways, so a pair can be found twice.
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """For each row of (word, n) its common form: (word, form, root, n, n_near, form_n).

    Of a word's near words the one with the largest n (the first in code-point
    order, if several have it) is its form, if its n is at least ``times`` that
    of the word; else form and form_n are null. ``root`` is where the forms of
    forms lead, the word itself if it has none. n_near counts the near words.
    Words must be distinct and not null. An empty table gives an empty result.
    """
    counts = keep(counts.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    near = keep(near.select("word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, form_n).alias("form_n")), "near")
    # A form occurs more often than its word, so no way leads back.
    roots = tree_roots(near.where("form IS NOT NULL"), "word", "form").withColumnRenamed("node", "word")
    return counts.join(near.join(roots, "word", "left"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
