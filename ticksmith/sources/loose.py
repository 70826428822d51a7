"""Tick files from elsewhere: one Parquet file or folder for each day, fields told by their position.

Other tools name the columns of their tick files as they like, and may change
the names from day to day. What stays is the order of the 15 feed fields. Spark
reads Parquet columns by name, so days whose files share their names are read
together under these names, and the fields are renamed afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.sources.feed import file_day, product_of, underlying_of
from ticksmith.sources.tables import RAW_FIELDS, TICK_COLUMNS


def _days(spark: SparkSession, path: str) -> list[str]:
    """The files and folders directly in ``path``, without hidden ones."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().toString() for f in found if not f.getPath().getName().startswith(("_", ".")))


def read_loose_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The ticks in the files or folders of ``path``, each named by its day, with the columns of the stored tick table.

    Fails if files of a day don't have the same 15 columns, or if there are none.
    """
    by_names: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for day in _days(spark, path):
        # Merged over all files of the day, so a file with other names shows as additional columns.
        names = tuple(spark.read.option("mergeSchema", True).parquet(day).columns)
        if len(names) != len(RAW_FIELDS):
            raise ValueError(f"{day} has {len(names)} columns instead of {len(RAW_FIELDS)}: {', '.join(names)}")
        by_names[names].append(day)
    if not by_names:
        raise ValueError(f"no tick files in {path}")
    parts = []
    for names, days in by_names.items():
        fields = [F.col("`" + name.replace("`", "``") + "`").cast("string").alias(field) for name, field in zip(names, RAW_FIELDS)]
        parts.append(spark.read.parquet(*days).select(file_day().alias("date"), *fields))
    ticks = reduce(DataFrame.union, parts)
    return ticks.withColumns({"underlying": underlying_of(F.col("c6")), "product": product_of(F.col("c6"))}).select(*TICK_COLUMNS)
