"""Stored tables, report files and streams: round trips, reruns, restarts and failures.

All feed lines, ticks and requests below are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixture_ticks import ticks
from ticksmith import jobs
from ticksmith.operators import prep
from ticksmith.sources import feed, requests
from ticksmith.streaming import count_stream, feed_stream

FEED_SCHEMA = "date string, line string"
QUOTE_LINE = "F@ {t} {s} 0 0 ABC_240119C10 3 1.05 0 0 4 1.10 0 Q {c}"
TRADE_LINE = "FT {t} {s} 0 0 ABC_240119C10 0 2 1.10 0 0 Q I"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _feed(spark, lines):
    return spark.createDataFrame(lines, FEED_SCHEMA)


ODD = [("20240102", "", "a\nb", None), ("20240102", "AB C.", "\r", "\r\n,\"\\"), ("20240103", "abc", " x ", "#"), ("20240103", "ABC", "", "\u2028")]


def test_quarantine_names_the_unreadable_field(spark):
    rows = [
        (1, 34200, "F@", "C", "A", "10", "1.00", "10", "1.10"),
        (2, 34210, "F@", "C", "A", "10", "N/A", "10", "1.10"),
        (3, 34220, "F@", "C", "A", "10", "1..05", "10", "1.10"),
        (4, 34230, "F@", "C", "A", "1x", "1.00", "10", "1.10"),
        (5, 34240, "FT", "C", "I", "4", "", "0", "0"),
    ]
    df = ticks(spark, rows)
    bad = {int(r.c3): r.reason for r in prep.bad_ticks(df).collect()}
    assert bad == {2: "bad_bid_price", 3: "bad_bid_price", 4: "bad_bid_size", 5: "bad_bid_price"}
    assert [r.seq for r in prep.prepare(df).collect()] == [1]


def test_invalid_requests_fail_the_run_with_a_listing(spark):
    reqs = spark.createDataFrame(
        [(1, "ABC", "20240102-20240105", None, None), (2, None, "20240102-20240105", None, None),
         (3, "ABC", "20240102:20240105", None, None), (4, "ABC", "20240231-20240301", None, 4)],
        "request_id long, underlying string, date_range string, list_template string, workers int",
    )
    with pytest.raises(requests.InvalidRequests) as err:
        requests.require_valid(reqs)
    message = str(err.value)
    assert "2 (no_underlying)" in message and "3 (bad_format)" in message and "4 (bad_date)" in message
    assert "1 (" not in message
    requests.require_valid(reqs.filter(F.col("request_id") == 1))


def test_feed_lines_parse_and_quarantine(spark):
    lines = _feed(spark, [
        ("20240102", QUOTE_LINE.format(t="34200000000", s="1", c="A") + " \r"),
        ("20240102", TRADE_LINE.format(t="34201000000", s="2")),
        ("20240102", "HB 34202000000"),
        ("20240102", ""),
        ("20240106", QUOTE_LINE.format(t="34203000000", s="3", c="B")),
    ])
    records = feed.feed_records(lines).collect()
    assert [(r.c1, r.product, r.underlying) for r in records] == [("F@", "ABC240119C10", "ABC"), ("FT", "ABC240119C10", "ABC")]
    reasons = sorted(r.reason for r in feed.feed_quarantine(lines).collect())
    assert reasons == sorted(["not_tick", "blank", "bad_date"])


def test_feed_stream_restarts_without_loss_or_repeat(spark, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    table, quarantine, checkpoint = (os.path.join(scratch_dir, n) for n in ("ticks", "quarantine", "checkpoint"))
    first = [("20240102", QUOTE_LINE.format(t="34200000000", s="1", c="A")), ("20240102", "HB 1")]
    second = [("20240103", QUOTE_LINE.format(t="34300000000", s="5", c="C")),
              ("20240103", TRADE_LINE.format(t="34301000000", s="6"))]
    _feed(spark, first).write.parquet(os.path.join(source, "part1"))
    feed_stream.ingest_feed_stream(spark, os.path.join(source, "part1"), table, quarantine, checkpoint)
    assert feed_stream.read_ingested(spark, table).count() == 1
    # A rerun with nothing new adds nothing.
    feed_stream.ingest_feed_stream(spark, os.path.join(source, "part1"), table, quarantine, checkpoint)
    assert feed_stream.read_ingested(spark, table).count() == 1
    _feed(spark, second).coalesce(1).write.mode("append").parquet(os.path.join(source, "part1"))
    feed_stream.ingest_feed_stream(spark, os.path.join(source, "part1"), table, quarantine, checkpoint)
    got = feed_stream.read_ingested(spark, table)
    assert sorted(r.c3 for r in got.collect()) == ["1", "5", "6"]
    assert feed_stream.read_quarantine(spark, quarantine).count() == 1


def test_count_stream_upserts_without_double_counting(spark, scratch_dir):
    source = os.path.join(scratch_dir, "ticks")
    result, checkpoint = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "checkpoint")
    all_ticks = ticks(spark)
    first = all_ticks.filter(F.col("c3").cast("int") <= 4)
    # The second file repeats row 4 exactly and brings the rest of the day.
    second = all_ticks.filter(F.col("c3").cast("int") >= 4)
    first.coalesce(1).write.parquet(source)
    count_stream.count_stream(spark, source, result, checkpoint)
    second.coalesce(1).write.mode("append").parquet(source)
    count_stream.count_stream(spark, source, result, checkpoint)
    got = count_stream.read_counts(spark, result).collect()
    assert len(got) == 1
    want = {c: 0 for c in "ABCOF"}
    for r in prep.quotes(prep.prepare(all_ticks)).collect():
        if r.condition in want:
            want[r.condition] += 1
    assert {c: got[0][c] for c in "ABCOF"} == want


def _made(*parts):
    path = os.path.join(*parts)
    os.makedirs(path)
    return path


def test_typed_table_is_stored_without_a_copy_of_the_ticks_in_memory(spark, sf001, monkeypatch):
    def persist(self, *level):
        raise AssertionError("ticks kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert jobs.prep_quotes(spark, sf001).count()
