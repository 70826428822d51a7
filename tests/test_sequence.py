"""The chunked stream operators agree with plain windows over whole streams."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticksmith.operators.sequence import add_chunks, positions, running


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for stream in ["s1", "s2", "s3"]:
        n = {"s1": 60, "s2": 5, "s3": 1}[stream]
        seqs = rnd.sample(range(1, 500), n)
        for s in seqs:
            v = rnd.choice([None, 1, 2, 3])
            rows.append((stream, s, v))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "k string, seq long, v int")


@pytest.mark.parametrize("chunk_rows", [1, 4, 7, 1000])
def test_running_matches_windows(frame, chunk_rows):
    c = add_chunks(frame, ["k"], "seq", rows_per_chunk=chunk_rows)
    c = running(c, ["k"], ["seq"], F.lit(1), "pos")
    c = running(c, ["k"], ["seq"], F.col("v"), "sum_v")
    c = running(c, ["k"], ["seq"], F.col("v"), "sum_v_ex", inclusive=False)
    c = running(c, ["k"], ["seq"], F.col("v"), "last_v", how="last")
    c = running(c, ["k"], ["seq"], F.col("v"), "prev_v", how="last", inclusive=False)
    c = running(c, ["k"], ["seq"], F.col("v"), "next_v", how="last", inclusive=False, reverse=True)
    got = {(r.k, r.seq): r for r in c.collect()}

    w = Window.partitionBy("k").orderBy("seq")
    up = w.rowsBetween(Window.unboundedPreceding, 0)
    ex = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    ref = frame.select(
        "k", "seq",
        F.row_number().over(w).alias("pos"),
        F.coalesce(F.sum("v").over(up), F.lit(0)).alias("sum_v"),
        F.coalesce(F.sum("v").over(ex), F.lit(0)).alias("sum_v_ex"),
        F.last("v", ignorenulls=True).over(up).alias("last_v"),
        F.last("v", ignorenulls=True).over(ex).alias("prev_v"),
        F.first("v", ignorenulls=True).over(after).alias("next_v"),
    ).collect()
    assert len(got) == len(ref)
    for r in ref:
        g = got[(r.k, r.seq)]
        for name in ["pos", "sum_v", "sum_v_ex", "last_v", "prev_v", "next_v"]:
            assert g[name] == r[name], (name, r, g)


def test_positions_dense_with_null_group(spark):
    df = spark.createDataFrame(
        [(None, 3), (None, 1), ("x", 2), ("x", 9), (None, 2)], "k string, seq long"
    )
    out = positions(df, ["k"], ["seq"], "seq", rows_per_chunk=1, null_safe=True).collect()
    got = sorted((r.k, r.seq, r.pos) for r in out if r.k is None)
    assert got == [(None, 1, 1), (None, 2, 2), (None, 3, 3)]
    assert sorted((r.seq, r.pos) for r in out if r.k == "x") == [(2, 1), (9, 2)]
