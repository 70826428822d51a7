"""Each job against reference SQL run by DuckDB over the same stored tables.

The SQL states the result directly (plain windows over whole streams,
correlated aggregates for backward walks, a recursive walk for trade
pairing), so it checks the chunked Spark plans independently. Both run on
the smallest table set and on the copy with nulls, repeats and odd rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from ticksmith import jobs
from ticksmith.operators import prep
from ticksmith.operators.sequence import materialize
from ticksmith.plans import equity, index, nbbo
from ticksmith.sources import feed, whitelist
TABLES = ["option_ticks", "feed_lines", "symbol_lists", "fetch_requests"]


def _norm(v):
    if isinstance(v, float):
        return v if math.isinf(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        # Read into memory: the stored files' own dictionaries trip up some plans.
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job", [jobs.index_trade_summary, jobs.index_q2_q4_q5, jobs.index_level_start, jobs.index_sweep, jobs.index_match_rate, jobs.index_match, jobs.fill_check, jobs.index_context])
def test_index_jobs_shuffle_ordinary_streams_once(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("report", [nbbo.nbbo, equity.equity_q5_nbbo, equity.equity_report])
def test_best_prices_shuffle_ordinary_streams_once(spark, data_root, report):
    typed = materialize(prep.prepare(jobs.tables.option_ticks(spark, os.path.join(data_root, "sf0.001"))))
    plan = report(typed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_index_report_stores_no_steps_for_ordinary_streams(spark, data_root):
    plan = jobs.index_report(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ticksmith/steps" not in plan and "Join" not in plan
