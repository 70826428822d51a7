"""Completing the stored tick table from a fresh copy of the feed.

Storing a day's feed again would double its ticks, and replacing the day would
lose ticks that only the first copy had. So the records of the fresh copy are
compared with the stored ones, and those that are missing are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.sources.feed import feed_records, product_of, underlying_of
from ticksmith.sources.sinks import add_ticks, read_ticks
from ticksmith.sources.tables import RAW_FIELDS, TICK_COLUMNS


def _compared(ticks: DataFrame) -> DataFrame:
    """Distinct day and feed fields, with null as empty text: a line loses the empty fields at its end."""
    return ticks.select("date", *[F.coalesce(c, F.lit("")).alias(c) for c in RAW_FIELDS]).distinct()


def _field(i: int) -> Column:
    """Field ``i`` as a parsed line has it: null if neither it nor any field after it has text."""
    return F.when(F.concat(*RAW_FIELDS[i:]) != "", F.col(RAW_FIELDS[i])).alias(RAW_FIELDS[i])


def missing_records(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct records of the feed ``lines`` that ``stored`` has no tick for on their day.

    A record is there if a tick has the same 15 fields; null and empty text are
    the same, otherwise text compares exactly. Both sides are made distinct on
    all compared columns first, so repeats are combined before the shuffle and
    the comparison needs none of its own.
    """
    fresh = _compared(feed_records(lines))
    missing = fresh.join(_compared(stored), ["date", *RAW_FIELDS], "left_anti")
    missing = missing.select("date", *[_field(i) for i in range(len(RAW_FIELDS))])
    return missing.withColumns({"underlying": underlying_of(F.col("c6")), "product": product_of(F.col("c6"))}).select(*TICK_COLUMNS)


def backfill(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Add to the stored tick table what the feed ``lines`` have and it lacks; a second run adds nothing.

    Stored rows aren't touched, and only the days of the feed are read.
    """
    days = [row.date for row in lines.select("date").distinct().collect()]  # as many as the feed has days
    add_ticks(missing_records(read_ticks(spark, table).where(F.col("date").isin(days)), lines), table)
