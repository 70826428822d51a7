"""A job of many steps doesn't pile up shuffle files."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from ticksmith.session import configure


def test_shuffle_files_go_with_their_query(spark, scratch_dir):
    configure(spark)
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = files()
    spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count().write.parquet(os.path.join(scratch_dir, "counts"))
    end = time.time() + 10  # they are removed in the background
    while files() - before and time.time() < end:
        time.sleep(0.2)
    assert not files() - before
