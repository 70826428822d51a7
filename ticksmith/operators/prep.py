"""Typed tick table: one schema for quotes and trades.

Trade records carry size, price and exchange in other fields than quotes.
The prepared table moves them into the quote layout so every report reads
the same columns: a trade's size and price sit in ``bid_size`` and
``bid_price``, its exchange in ``exchange`` and its trade condition in
``condition``; its ask fields are 0. Every swap reads the original fields.

Exact repeats of a raw row count once. Rows whose time, sequence number, or a
size or price they take is not a plain number are left out of the prepared
table and reported by :func:`bad_ticks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.scalars import OPEN_US, as_price, as_size, is_digits, is_plain_number

QUOTE = "F@"
TRADE = "FT"

PREPARED_COLUMNS = [
    "date", "underlying", "product", "type", "time", "seq", "symbol",
    "bid_size", "bid_price", "ask_size", "ask_price", "exchange", "condition",
]

# Stream keys and the total order of a contract's day: seq, then time, then the rest.
STREAM = ["date", "product"]
STREAM_ORDER = [
    "seq", "time", "type", "symbol", "bid_size", "bid_price", "ask_size",
    "ask_price", "exchange", "condition", "underlying",
]


def _layout(ticks: DataFrame) -> dict[str, Column]:
    trade = F.col("c1") == F.lit(TRADE)
    return {
        "size_b": F.when(trade, F.col("c8")).otherwise(F.col("c7")),
        "price_b": F.when(trade, F.col("c9")).otherwise(F.col("c8")),
        "size_a": F.when(trade, F.lit("0")).otherwise(F.col("c11")),
        "price_a": F.when(trade, F.lit("0")).otherwise(F.col("c12")),
        "exchange": F.when(trade, F.col("c12")).otherwise(F.col("c14")),
        "condition": F.when(trade, F.col("c13")).otherwise(F.col("c15")),
    }


def _problems(lay: dict[str, Column]) -> Column:
    """First unreadable field of a raw row, or null when the row is readable."""
    time_ok = is_digits("c2") & F.col("c2").try_cast("long").isNotNull()
    seq_ok = is_digits("c3") & F.col("c3").try_cast("long").isNotNull()
    return (
        F.when(~time_ok, F.lit("bad_time"))
        .when(~seq_ok, F.lit("bad_seq"))
        .when(~is_plain_number(lay["size_b"]), F.lit("bad_bid_size"))
        .when(~is_plain_number(lay["price_b"]), F.lit("bad_bid_price"))
        .when(~is_plain_number(lay["size_a"]), F.lit("bad_ask_size"))
        .when(~is_plain_number(lay["price_a"]), F.lit("bad_ask_price"))
        .when(as_size(lay["size_b"]).isNull() | as_size(lay["size_a"]).isNull(), F.lit("size_range"))
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Raw rows with exact repeats removed."""
    return ticks.distinct()


def checked_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct raw rows with ``problem``: why prep leaves the row out, or null."""
    return checked_rows(distinct_ticks(ticks))


def checked_rows(raw: DataFrame) -> DataFrame:
    """Rows already free of repeats, with ``problem`` as in :func:`checked_ticks`."""
    return raw.withColumn("problem", _problems(_layout(raw)))


def prepare(ticks: DataFrame) -> DataFrame:
    """The prepared tick table (see the module docstring)."""
    return prepare_rows(distinct_ticks(ticks))


def prepare_rows(raw: DataFrame) -> DataFrame:
    """Type and re-lay rows that are already free of repeats; unreadable rows are dropped."""
    lay = _layout(raw)
    kept = raw.filter(_problems(lay).isNull())
    lay = _layout(kept)
    return kept.select(
        "date",
        "underlying",
        "product",
        F.col("c1").alias("type"),
        F.col("c2").try_cast("long").alias("time"),
        F.col("c3").try_cast("long").alias("seq"),
        F.col("c6").alias("symbol"),
        as_size(lay["size_b"]).alias("bid_size"),
        as_price(lay["price_b"]).alias("bid_price"),
        as_size(lay["size_a"]).alias("ask_size"),
        as_price(lay["price_a"]).alias("ask_price"),
        lay["exchange"].alias("exchange"),
        lay["condition"].alias("condition"),
    )


def bad_ticks(ticks: DataFrame) -> DataFrame:
    """Quarantine: distinct raw rows that :func:`prepare` leaves out, with the reason.

    They are picked before repeats are looked for, so only they are shuffled.
    """
    return distinct_ticks(bad_rows(ticks))


def bad_rows(raw: DataFrame) -> DataFrame:
    """The unreadable ones of raw rows, with the reason."""
    return checked_rows(raw).filter(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason")


def quotes(prepared: DataFrame) -> DataFrame:
    """Prepared rows of type 'F@'."""
    return prepared.filter(F.col("type") == F.lit(QUOTE))


def trades(prepared: DataFrame) -> DataFrame:
    """Prepared rows of type 'FT'."""
    return prepared.filter(F.col("type") == F.lit(TRADE))


def tick_quality_summary(ticks: DataFrame) -> DataFrame:
    """Per contract and day: rows, exact repeats, quotes, trades, unreadable and pre-open rows.

    ``rows`` counts input rows; the rest count distinct rows. ``first_seq``
    and ``last_seq`` span the rows the prepared table keeps.
    """
    totals = ticks.groupBy(*STREAM).agg(F.count(F.lit(1)).alias("rows"))
    checked = checked_ticks(ticks)
    kept = F.col("problem").isNull()
    seq = F.when(kept, F.col("c3").try_cast("long"))
    per = checked.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("c1") == QUOTE).alias("quotes"),
        F.count_if(F.col("c1") == TRADE).alias("trades"),
        F.count_if(~kept).alias("bad_rows"),
        F.count_if(kept & (F.col("c2").try_cast("long") < F.lit(OPEN_US))).alias("pre_open"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
    )
    return totals.join(per, STREAM).select(
        *STREAM,
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "quotes", "trades", "bad_rows", "pre_open", "first_seq", "last_seq",
    )


# Reference SQL (DuckDB) over the raw table ``option_ticks``: the prepared rows as a CTE
# named ``prep``, and the stream order with Spark's null placement.
PLAIN_NUMBER_SQL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
PREPARED_CTE_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM option_ticks),
lay AS (
  SELECT date, underlying, product, c1, c2, c3, c6,
         CASE WHEN c1 = 'FT' THEN c8 ELSE c7 END AS sb,
         CASE WHEN c1 = 'FT' THEN c9 ELSE c8 END AS pb,
         CASE WHEN c1 = 'FT' THEN '0' ELSE c11 END AS sa,
         CASE WHEN c1 = 'FT' THEN '0' ELSE c12 END AS pa,
         CASE WHEN c1 = 'FT' THEN c12 ELSE c14 END AS ex,
         CASE WHEN c1 = 'FT' THEN c13 ELSE c15 END AS cond
  FROM raw
),
prep AS (
  SELECT date, underlying, product, c1 AS type, CAST(c2 AS BIGINT) AS time, CAST(c3 AS BIGINT) AS seq,
         c6 AS symbol,
         CAST(round(CAST(sb AS DOUBLE)) AS INTEGER) AS bid_size, round(CAST(pb AS DOUBLE), 2) AS bid_price,
         CAST(round(CAST(sa AS DOUBLE)) AS INTEGER) AS ask_size, round(CAST(pa AS DOUBLE), 2) AS ask_price,
         ex AS exchange, cond AS condition
  FROM lay
  WHERE coalesce(regexp_full_match(c2, '[0-9]+'), false) AND coalesce(regexp_full_match(c3, '[0-9]+'), false)
    AND coalesce(regexp_full_match(sb, {PLAIN_NUMBER_SQL}), false)
    AND coalesce(regexp_full_match(pb, {PLAIN_NUMBER_SQL}), false)
    AND coalesce(regexp_full_match(sa, {PLAIN_NUMBER_SQL}), false)
    AND coalesce(regexp_full_match(pa, {PLAIN_NUMBER_SQL}), false)
)
"""
STREAM_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in STREAM_ORDER)
PREP_QUOTES_SQL = PREPARED_CTE_SQL + "SELECT * FROM prep"
TICK_QUALITY_SUMMARY_SQL = PREPARED_CTE_SQL + """,
kept AS (SELECT date, product, count(*) FILTER (WHERE time < 34200000000) AS pre_open,
                min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_kept
         FROM prep GROUP BY date, product),
per AS (SELECT date, product, count(*) AS n_distinct, count(*) FILTER (WHERE c1 = 'F@') AS quotes,
               count(*) FILTER (WHERE c1 = 'FT') AS trades FROM raw GROUP BY date, product),
tot AS (SELECT date, product, count(*) AS rows FROM option_ticks GROUP BY date, product)
SELECT tot.date, tot.product, rows, rows - n_distinct AS repeated_rows, quotes, trades,
       n_distinct - coalesce(n_kept, 0) AS bad_rows, coalesce(pre_open, 0) AS pre_open, first_seq, last_seq
FROM tot JOIN per USING (date, product) LEFT JOIN kept USING (date, product)
"""
