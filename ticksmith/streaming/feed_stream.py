"""Feed ingest as a stream.

Feed files are read with Structured Streaming's file source and written by
the file sink, partitioned by date and underlying. Both keep their progress
in a checkpoint folder, and the sink commits files through its own log, so a
stopped job restarts where it left off and every line lands exactly once.
Record lines and quarantined lines are two queries over the same source,
each with its own checkpoint. Files are Parquet or, as a live feed leaves them,
plain text; the records can be kept to each day's whitelist. ``availableNow`` processes what is there and
stops, so the job can run on a schedule.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.sources.feed import judged_lines, read_text_feed
from ticksmith.sources.sinks import PARTITIONS, read_ticks
from ticksmith.sources.tables import TICK_COLUMNS
from ticksmith.sources.whitelist import whitelist_semi

FEED_SCHEMA = "date string, line string"


def _stream(df: DataFrame, path: str, checkpoint: str, partitions: list[str] | None):
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .outputMode("append")
    )
    if partitions:
        writer = writer.partitionBy(*partitions)
    return writer.start()


def ingest_feed_stream(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    text: bool = False,
    lists: DataFrame | None = None,
) -> None:
    """Consume all feed files available at ``source``, then stop.

    Records go to ``table`` (partitioned by date and underlying), rejected
    lines with their reason to ``quarantine``; progress lives in
    ``checkpoint``. Running it again only picks up files not yet consumed.
    With ``text``, ``source`` holds text files whose name or folder gives the
    day. ``lists`` (date, symbol) names the contracts to keep of each day; it
    has to be complete for a day before that day's files arrive.
    """
    if text:
        lines = read_text_feed(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger)
    else:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.parquet(source)
    judged = judged_lines(lines)
    records = judged.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)
    if lists is not None:
        records = whitelist_semi(records, lists)
    rejected = judged.filter(F.col("reason").isNotNull()).select("date", "line", "reason")
    queries = [
        _stream(records, table, os.path.join(checkpoint, "records"), PARTITIONS),
        _stream(rejected, quarantine, os.path.join(checkpoint, "quarantine"), None),
    ]
    for q in queries:
        q.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of a streamed tick table."""
    return read_ticks(spark, table)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema("date string, line string, reason string").parquet(quarantine)
