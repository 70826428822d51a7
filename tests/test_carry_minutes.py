"""Quotes are carried over chunk edges, and whole streams need no shuffle to be told apart from cut ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.sequence import WHOLE, add_chunks
from ticksmith.plans import nbbo


@pytest.mark.parametrize("rows", [2, 100])
def test_quotes_are_carried_over_chunk_edges(spark, monkeypatch, rows):
    monkeypatch.setattr(nbbo, "CARRY_ROWS", rows)
    quotes = [("d", "p", 1, "A", 1, 1.0, 1, 2.0), ("d", "p", 5, "B", 2, 1.5, 2, 2.5), ("d", "p", 9, "B", 3, 1.6, 3, 2.6), ("d", "p", 10, "B", 4, 1.7, 4, 2.7)]
    pivot = spark.createDataFrame(quotes, "date string, product string, seq long, exchange string, bid_size int, bid_price double, ask_size int, ask_price double")
    got = sorted(tuple(r)[2:] for r in nbbo.exchange_quote_carry(None, pivot).collect())
    a = (1, 1.0, 1, 2.0)
    assert got == [
        (1, "A", *a), (1, "B", None, 0.0, None, float("inf")), (5, "A", *a), (5, "B", 2, 1.5, 2, 2.5),
        (9, "A", *a), (9, "B", 3, 1.6, 3, 2.6), (10, "A", *a), (10, "B", 4, 1.7, 4, 2.7),
    ]


def test_rows_are_not_shuffled_to_find_their_chunk(spark):
    rows = spark.range(100).select(F.lit("d").alias("date"), F.col("id").alias("seq"))
    chunked = add_chunks(rows, ["date"], "seq", rows_per_chunk=1000, deal=False)
    assert "SortMergeJoin" not in chunked._jdf.queryExecution().toString()
    assert chunked.select("_chunk").distinct().collect() == [(WHOLE,)]
