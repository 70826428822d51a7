"""A worked example: one contract's day of nine ticks on two exchanges.

The rows are made up for the tests. Quotes carry '0' in c9 and c13.
"""

from __future__ import annotations

DATE = "20240102"
SYMBOL = "ABC_0"

# seq, seconds of day, type, exchange, condition, bid size, bid price, ask size, ask price
ROWS = [
    (1, 34200, "F@", "C", "A", "10", "1.00", "10", "1.10"),
    (2, 34210, "F@", "N", "B", "5", "1.05", "5", "1.10"),
    (3, 34220, "FT", "C", "I", "4", "1.10", "0", "0"),
    (4, 34225, "F@", "C", "A", "10", "1.00", "1", "1.10"),
    (5, 34290, "F@", "C", "C", "0", "1.00", "6", "1.05"),
    (6, 34300, "F@", "N", "O", "0", "0.00", "5", "0.00"),
    (7, 34302, "FT", "N", "S", "5", "1.05", "0", "0"),
    (8, 34305, "F@", "C", "A", "2", "1.00", "6", "1.05"),
    (9, 34310, "FT", "C", "a", "6", "1.05", "0", "0"),
]

COLUMNS = ["date", "underlying", "product"] + [f"c{i}" for i in range(1, 16)]


def raw_row(seq, secs, kind, ex, cond, bsize, bprice, asize, aprice, date=DATE, symbol=SYMBOL):
    time = f"{secs:05d}000000"
    under = symbol.split("_")[0]
    product = symbol.replace("_", "")
    if kind == "FT":
        fields = [kind, time, str(seq), "0", "0", symbol, "0", bsize, bprice, "0", "0", ex, cond, "0", "0"]
    else:
        fields = [kind, time, str(seq), "0", "0", symbol, bsize, bprice, "0", "0", asize, aprice, "0", ex, cond]
    return (date, under, product, *fields)


def ticks(spark, rows=ROWS, **kw):
    return spark.createDataFrame([raw_row(*r, **kw) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))
