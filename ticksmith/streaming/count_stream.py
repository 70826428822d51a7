"""The count report kept current while the tick table grows.

Tick files are read as a stream, which only tells the contracts and days that
new files touch. Each micro-batch counts these anew from the tick table
itself, reading only the touched days of it, so repeated rows in later files
count once and nothing has to be remembered between batches. The counts are upserted into a result table
partitioned by date, replacing only the dates they touch. The merged rows
are checkpointed before they overwrite their partitions, so a batch that is
replayed after a failure writes the same result again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.operators.prep import STREAM, prepare
from ticksmith.operators.sequence import join_keys
from ticksmith.plans.count import COUNTED_CONDITIONS, count_cc
from ticksmith.sources.tables import TICK_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TICK_COLUMNS])
RESULT_COLUMNS = ["date", "underlying", "product", "symbol", *COUNTED_CONDITIONS]


def _read_result(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_counts(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _upserter(source: str, path: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.distinct().persist()
        # The days are few. As constants they reach the scan, which skips other days' folders and row groups.
        days = [row.date for row in touched.select("date").distinct().collect()]
        named = [day for day in days if day is not None]
        of_days = F.col("date").isin(named) if len(named) == len(days) else F.col("date").isin(named) | F.col("date").isNull()
        ticks = join_keys(spark.read.schema(RAW_SCHEMA).parquet(source).where(of_days), touched, STREAM, "left_semi", null_safe=True)
        merged = count_cc(prepare(ticks))
        old = _read_result(spark, path)
        if old is not None:
            kept = join_keys(old, touched.select("date").distinct(), ["date"], "left_semi", null_safe=True)
            merged = join_keys(kept, touched, STREAM, "left_anti", null_safe=True).unionByName(merged)
        merged = merged.checkpoint()
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(path)
        )
        touched.unpersist()

    return upsert


def count_stream(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume the tick files at ``source`` into the count table at ``result``, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).select(*STREAM).writeStream
        .option("checkpointLocation", os.path.join(checkpoint, "counts"))
        .foreachBatch(_upserter(source, result))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, result: str) -> DataFrame:
    """The count table as last upserted."""
    schema = "underlying string, product string, symbol string, A long, B long, C long, O long, F long, date string"
    return spark.read.schema(schema).parquet(result).select(*RESULT_COLUMNS)
