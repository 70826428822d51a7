"""Option prices and implied volatility by Black's 1976 formula, on whole columns at once."""

from __future__ import annotations

from math import erfc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_erfc = np.vectorize(erfc, otypes=[float])
#: Above this volatility over an option's whole life its price can't be told from the highest possible one.
HIGHEST = 100.0


def black_price(forward: np.ndarray, strike: np.ndarray, call: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Price without interest of calls and puts whose volatility over their whole life is ``total`` (above 0)."""
    d1 = np.log(forward / strike) / total + total / 2
    sign = np.where(call, 1.0, -1.0)
    below = lambda d: _erfc(-sign * d / np.sqrt(2)) / 2
    return sign * (forward * below(d1) - strike * below(d1 - total))


@F.pandas_udf(DoubleType())
def implied_volatility(forward: pd.Series, strike: pd.Series, call: pd.Series, price: pd.Series, years: pd.Series) -> pd.Series:
    """The yearly volatility that gives ``price``; null where none does, or forward, strike or years aren't above 0.

    The price rises with the volatility, from what exercising at the forward
    would bring up to the forward (calls) or the strike (puts), so halving the
    range that holds it always ends at the answer.
    """
    f, k, p, t = (x.to_numpy(dtype=float, na_value=np.nan) for x in (forward, strike, price, years))
    c = call.to_numpy(dtype=bool, na_value=False)
    least, most = np.maximum(np.where(c, f - k, k - f), 0), np.where(c, f, k)
    given = (f > 0) & (k > 0) & (t > 0) & (p > least) & (p < most)
    out = np.full(len(f), np.nan)
    f, k, c, p = f[given], k[given], c[given], p[given]
    low, high = np.zeros(len(f)), np.full(len(f), HIGHEST)
    while len(f) and ((high - low) > 1e-13 * high).any():
        middle = (low + high) / 2
        under = black_price(f, k, c, middle) < p
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    out[given] = high / np.sqrt(t[given])
    return pd.Series(out).astype("Float64").mask(~given)
