"""Every report on the worked nine-tick example, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ticksmith.operators.prep import prepare
from ticksmith.plans import equity, index, nbbo

from fixture_ticks import ticks


@pytest.fixture(scope="module")
def raw(spark):
    return ticks(spark)


@pytest.fixture(scope="module")
def prepared(raw):
    return prepare(raw)


def test_nbbo(prepared):
    rows = sorted(nbbo.nbbo(prepared).collect(), key=lambda r: r.seq)
    got = [(r.seq, r.next_seq, r.nbb, r.nbo, r.nbb_ex, r.nbo_ex) for r in rows]
    assert got == [
        (1, 2, 1.00, 1.10, "10", "10"),
        (2, 4, 1.05, 1.10, "01", "11"),
        (4, 5, 1.05, 1.10, "01", "11"),
        (5, 6, 1.05, 1.05, "01", "10"),
        (6, 8, 1.00, 1.05, "10", "10"),
        (8, None, 1.00, 1.05, "10", "10"),
    ]
    ex = nbbo.nbbo_exchanges(prepared).collect()[0]
    assert (ex.exchanges, ex.n) == ("CN", 2)


def test_equity(prepared):
    q1 = {r.trade_seq: r.q1_seq for r in equity.equity_q1(prepared).collect()}
    assert q1 == {3: None, 7: 6, 9: 5}
    q5 = {r.trade_seq: (r.side, r.before_q5_seq, r.q5_seq) for r in equity.equity_q5(prepared).collect()}
    assert q5 == {3: (None, None, None), 7: (None, None, None), 9: ("ask", 4, 5)}
    best = equity.equity_q5_nbbo(prepared).collect()
    assert [(r.trade_seq, r.nbb, r.nbo, r.nbb_ex, r.nbo_ex) for r in best] == [(9, 1.05, 1.10, "01", "11")]
    ctx = sorted((r.trade_seq, r.offset, r.seq) for r in equity.equity_context(prepared).collect())
    assert ctx == [(7, -1, 2), (9, -2, 1), (9, -1, 4), (9, 1, 8)]
    report = {r.trade_time: r for r in equity.equity_report(prepared).collect()}
    assert len(report) == 3 and len(equity.equity_report(prepared).columns) == 2 + 75
    r9 = report[34310000000]
    assert (r9.q5_bid_price, r9.q5_ask_price, r9.q5_nbb_ex, r9["q_t-1_bid_size"]) == (1.00, 1.05, "01", 10)


def test_index(raw):
    scope = index.index_scope(raw).collect()
    seq_of = {r.qn: r.seq for r in scope if r.type == "F@"}
    seq_of[None] = None
    trades = {r.seq: r.qn for r in scope if r.type == "FT"}
    assert trades == {3: 2, 7: 5}

    match = {r.trade_seq: (seq_of[r.q1_qn], r.indicator) for r in index.index_match(raw).collect()}
    assert match == {3: (2, 0), 7: (2, 0)}
    sweep = {r.trade_seq: (seq_of[r.q1_qn], r.indicator, r.paired_seq) for r in index.index_sweep(raw).collect()}
    assert sweep == {3: (2, 0, None), 7: (2, 0, None)}

    levels = {r.trade_seq: (r.side, seq_of[r.q3_qn], seq_of[r.q6_qn])
              for r in index.index_level_start(raw).collect()}
    assert levels == {3: ("b", 1, 1), 7: ("s", 2, 1)}
    around = {r.trade_seq: (seq_of[r.q2_qn], seq_of[r.q4_qn], seq_of[r.q5_qn])
              for r in index.index_q2_q4_q5(raw).collect()}
    assert around == {3: (1, 4, 4), 7: (1, 4, 4)}

    summary = {r.trade_seq: r for r in index.index_trade_summary(raw).collect()}
    assert summary[3].midpoint == pytest.approx(1.075) and summary[3].time_to_fill == pytest.approx(10.0)
    assert summary[7].time_to_fill == pytest.approx(0.0) and summary[7].trade_time == "09:31:42.000000"

    ctx = {}
    for r in index.index_context(raw).collect():
        ctx.setdefault(r.trade_seq, {})[r.label] = seq_of[r.qn]
    assert ctx[3] == {"t-3": 6, "t-2": 5, "t-1": 4, "t0": 2, "t+1": 1}
    assert ctx[7] == {"t-1": 8, "t0": 6, "t+1": 5, "t+2": 4}

    report = index.index_report(raw)
    assert len(report.columns) == 1 + 80
    rates = index.index_match_rate(raw).collect()[0]
    assert (rates.trades, rates.unmatched_rate, rates.match_rate) == (2, 0.0, 1.0)
