"""Stored tables of a data folder.

A folder holds one Parquet dataset per table (``option_ticks``,
``feed_lines``, ``symbol_lists``, ``fetch_requests``). Readers only name the
columns they need, so Parquet pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_FIELDS = [f"c{i}" for i in range(1, 16)]
TICK_COLUMNS = ["date", "underlying", "product", *RAW_FIELDS]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds the files of table ``name``, be it one file or a folder of them.

    A stream takes a plain path for a folder; as a pattern, the same path may be a file too.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def option_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick records: day, underlying, product and the 15 feed fields."""
    return table(spark, folder, "option_ticks").select(*TICK_COLUMNS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed text, one received line per row with the day it was fetched for."""
    return table(spark, folder, "feed_lines").select("date", "line")


def symbol_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day contract whitelists as typed."""
    return table(spark, folder, "symbol_lists").select("date", "symbol")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest requests: underlying, inclusive date range, whitelist template."""
    return table(spark, folder, "fetch_requests").select(
        "request_id", "underlying", "date_range", "list_template", "workers"
    )
