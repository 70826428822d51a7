"""A hot contract spreads over tasks, and streams read tables stored as folders of files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ticksmith import jobs
from ticksmith.operators.sequence import add_chunks
from ticksmith.sources import tables


def test_chunks_of_one_stream_lie_in_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(10_000).select(F.lit("d").alias("date"), F.lit("p").alias("product"), F.col("id").alias("seq"))
        chunked = add_chunks(rows, ["date", "product"], "seq", rows_per_chunk=500)
        assert chunked.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_feed_stream_reads_a_folder_of_files(spark, sf001, scratch_dir):
    tables.feed_lines(spark, sf001).repartition(3).write.parquet(os.path.join(scratch_dir, "feed_lines.parquet"))
    assert jobs.feed_stream_ingest(spark, scratch_dir).count() == jobs.feed_ingest(spark, sf001).count() > 0
