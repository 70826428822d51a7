"""Implied volatilities against prices worked out from known ones. All quotes are made up for the tests."""

from __future__ import annotations

import datetime as dt
from math import log, sqrt
from statistics import NormalDist

import pytest

from ticksmith.plans.trading import implied_volatility

CHAIN = "date string, underlying string, expiry date, strike double, call_bid double, call_ask double, put_bid double, put_ask double"
N = NormalDist().cdf


def _price(forward, strike, call, volatility, years):
    total = volatility * sqrt(years)
    d1 = log(forward / strike) / total + total / 2
    value = forward * N(d1) - strike * N(d1 - total)
    return value if call else value - forward + strike


def test_known_volatilities_are_found(spark):
    expiry, forward, years = dt.date(2024, 3, 15), 101.5, 73 / 365
    smile = {80.0: 0.45, 100.0: 0.3, 101.5: 0.29, 110.0: 0.25, 130.0: 0.6}
    rows = []
    for strike, volatility in smile.items():
        call, put = (_price(forward, strike, side, volatility, years) for side in (True, False))
        rows.append(("20240102", "ABC", expiry, strike, call - 0.001, call + 0.001, put - 0.001, put + 0.001))
    found = {r.strike: r for r in implied_volatility(spark.createDataFrame(rows, CHAIN)).collect()}
    assert {k: (r.forward, r.side) for k, r in found.items()} == {k: (forward, "P" if k < forward else "C") for k in smile}
    for strike, volatility in smile.items():
        assert found[strike].iv == pytest.approx(volatility, rel=1e-9)


def test_quotes_that_give_no_volatility(spark):
    day, expiry = "20240102", dt.date(2024, 2, 2)
    rows = [
        # Two strikes equally close: the lower one gives the forward, 10 + 2 - 1.
        (day, "TIE", expiry, 10.0, 2.0, 2.0, 1.0, 1.0), (day, "TIE", expiry, 12.0, 1.0, 1.0, 2.0, 2.0),
        # No bid, a crossed quote, no quote.
        (day, "TIE", expiry, 13.0, 0.0, 1.0, 2.0, 2.0), (day, "TIE", expiry, 14.0, 2.0, 1.0, 2.0, 2.0), (day, "TIE", expiry, 15.0, None, None, 4.0, 4.0),
        # A call for more than the forward has no volatility.
        (day, "TIE", expiry, 16.0, 11.0, 11.5, None, None),
        # A forward below zero.
        (day, "NEG", expiry, 1.0, 1.0, 1.0, 3.0, 3.0),
        # No strike with both; over on the day; no real day.
        (day, "ONE", expiry, 1.0, 1.0, 1.0, None, None), (day, "END", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0), ("20240199", "BAD", expiry, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    got = implied_volatility(spark.createDataFrame(rows, CHAIN)).collect()
    assert sorted((r.underlying, r.strike, r.forward, r.side, r.price, r.iv is None) for r in got) == [
        ("NEG", 1.0, -1.0, "C", 1.0, True), ("TIE", 10.0, 11.0, "P", 1.0, False), ("TIE", 12.0, 11.0, "C", 1.0, False), ("TIE", 16.0, 11.0, "C", 11.25, True),
    ]
    assert implied_volatility(spark.createDataFrame([], CHAIN)).count() == 0
