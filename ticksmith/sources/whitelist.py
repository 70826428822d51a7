"""Per-day contract whitelists.

A listed symbol matches a stored product once every '_' and blank is removed
from it. The cleaned list has one row per day and contract, so it is small
next to the ticks; the semi-join lets adaptive execution broadcast it when
its measured size allows and shuffle otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def listed_product(symbol: F.Column) -> F.Column:
    """A listed symbol as a product name: every '_' and blank removed, nothing else changed."""
    return F.regexp_replace(symbol, "[_ ]", "")


def read_list_files(spark: SparkSession, template: str) -> DataFrame:
    """Lists (date, symbol) from CSV files with a ``symbol`` column, named by ``template`` with the day in place of ``{}``.

    The name may be that of a folder with the day's files.
    """
    before, after = template.split("{}")
    day = re.escape(before.rsplit("/", 1)[-1]) + "([0-9]{8})" + re.escape(after) + r"(?:/[^/]*)?\z"
    rows = spark.read.option("header", True).csv(f"{before}{'[0-9]' * 8}{after}")
    return rows.select(F.regexp_extract(F.col("_metadata.file_path"), day, 1).alias("date"), "symbol")


def whitelist_normalize(lists: DataFrame) -> DataFrame:
    """Distinct (date, product) of the lists, with how many listed rows gave each."""
    cleaned = lists.select("date", listed_product(F.col("symbol")).alias("product"))
    cleaned = cleaned.filter(F.col("product") != "")
    return cleaned.groupBy("date", "product").agg(F.count(F.lit(1)).alias("n_listed"))


def whitelist_semi(ticks: DataFrame, lists: DataFrame) -> DataFrame:
    """Ticks whose contract is on the whitelist of their day; repeats of a tick stay."""
    listed = whitelist_normalize(lists).select("date", "product")
    return ticks.join(listed, ["date", "product"], "left_semi").select(*ticks.columns)


# Reference SQL (DuckDB) over ``symbol_lists`` and ``option_ticks``.
WHITELIST_NORMALIZE_SQL = """
SELECT date, product, count(*) AS n_listed
FROM (SELECT date, regexp_replace(symbol, '[_ ]', '', 'g') AS product FROM symbol_lists)
WHERE product <> '' GROUP BY date, product"""
WHITELIST_SEMI_SQL = f"""
SELECT t.* FROM option_ticks t
WHERE EXISTS (SELECT 1 FROM ({WHITELIST_NORMALIZE_SQL}) w WHERE w.date = t.date AND w.product = t.product)"""
