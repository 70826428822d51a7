"""Intermediate tables of a running job, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ticksmith.session import checkpoint_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table.

    This cuts the plan, runs the work once for several readers, survives lost
    executors, and lets Spark see the table's real size when it picks joins.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/ticksmith-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
