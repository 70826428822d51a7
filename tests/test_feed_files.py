"""Text feeds followed as a stream, the backfill, and tick files from elsewhere.

All feed lines and ticks below are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from fixture_ticks import ticks
from ticksmith import jobs
from ticksmith.plans import nbbo
from ticksmith.sources import backfill, feed, requests
from ticksmith.sources.tables import RAW_FIELDS

LINE = "F@ {t} {s} 0 0 {symbol} 3 1.05 0 0 4 1.10 0 Q A"


def _line(s, symbol="ABC_240119C10", t="34200000000"):
    return LINE.format(t=t, s=s, symbol=symbol)


def _put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_text_feed_is_followed_without_loss_or_repeat(spark, scratch_dir):
    put = lambda name, text: _put(os.path.join(scratch_dir, "feed", name), text)
    files, out = os.path.join(scratch_dir, "feed", "*"), os.path.join(scratch_dir, "out")
    lists = spark.createDataFrame([("20240102", "ABC _240119C10"), ("20240102", "ABC240119C10"), ("20240103", "XYZ_1")], "date string, symbol string")
    put("20240102.txt", f"{_line(1)}\r\n{_line(1)}\n{_line(2, 'XYZ_1')}\nHB 1\u2028x\n")
    # The file's number looks like a day but isn't one.
    put("date=20240103/part-00000-20240102-1111-2222-3333-444444444444-c000.txt", f"{_line(3)}\n{_line(4, 'XYZ_1')}")
    seen = lambda df: sorted((r.date, r.c3) for r in df.collect())
    want = [("20240102", "1"), ("20240102", "1"), ("20240103", "4")]
    assert seen(jobs.live_feed_ingest(spark, files, out, lists)) == want
    assert seen(jobs.live_feed_ingest(spark, files, out, lists)) == want
    put("20240102-b.txt", _line(5))
    put("20240106.txt", _line(6))  # a Saturday
    assert seen(jobs.live_feed_ingest(spark, files, out, lists)) == sorted([*want, ("20240102", "5")])
    refused = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r.date, r.line[:4], r.reason) for r in refused) == [("20240102", "HB 1", "not_tick"), ("20240106", "F@ 3", "bad_date")]


def test_symbol_ingest_replaces_and_checks_first(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "ticks")
    _put(f"{feed}/20240102.txt", f"{_line(1)}\n{_line(2, 'ABCD_1')}\n{_line(3, 'abc_1')}\n")
    _put(f"{feed}/20240105.txt", _line(4))
    _put(f"{feed}/20240108.txt", _line(5))
    seen = lambda days: sorted(r.c3 for r in jobs.symbol_ingest(spark, feed, out, "ABC", days).collect())
    for symbol, days in (("", "20240101-20240105"), ("ABC", "20240101"), ("ABC", "20240101-20240199")):
        with pytest.raises(requests.InvalidRequests):
            jobs.symbol_ingest(spark, feed, out, symbol, days)
    assert not os.path.exists(out)
    assert seen("20240101-20240105") == ["1", "4"]
    assert seen("20240103-20240108") == ["4", "5"]
    assert seen("20240108-20240103") == []


def test_ticks_of_other_files_are_stored_once_for_both_outputs(spark, scratch_dir):
    one, files = ticks(spark), os.path.join(scratch_dir, "files")
    one.select(RAW_FIELDS).write.parquet(os.path.join(files, one.first().date))
    steps = os.path.join(spark.conf.get("spark.checkpoint.dir"), "ticksmith", "steps")
    before = set(os.listdir(steps)) if os.path.isdir(steps) else set()
    jobs.loose_file_best_prices(spark, files, os.path.join(scratch_dir, "out"))
    new = set(os.listdir(steps)) - before
    assert sum(not spark.read.parquet(os.path.join(steps, name)).isEmpty() for name in new) == 1


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("20310303", "F@ 1")], "date string, line string")
    plan = feed.feed_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
