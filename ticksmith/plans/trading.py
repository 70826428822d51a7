"""Reports on trades and closing quotes beside the five report kinds.

Execution quality holds each trade against the best prices just before it,
presence tells how long exchanges stand at them, minute bars sum up the trades
of a contract, the option chain lays out an underlying's closing quotes, and
implied volatilities are read from these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions import volatility
from ticksmith.functions.scalars import at_time, day_of, minute_floor_us
from ticksmith.operators.prep import PREPARED_CTE_SQL, QUOTE, STREAM, STREAM_ORDER, STREAM_ORDER_SQL, TRADE, trades
from ticksmith.operators.sequence import as_of, materialize
from ticksmith.plans.nbbo import EXCHANGE_QUOTE_CARRY_SQL, INF, NBBO_SQL, exchange_names, nbbo, timed_steps


def _order() -> Column:
    return F.struct(*STREAM_ORDER)


def execution_quality(prepared: DataFrame) -> DataFrame:
    """Per day, underlying and exchange: how its trades compare with the best bid and offer just before them.

    ``priced`` trades have both best prices; of these, ``crossed`` came while
    the best bid was at or above the best offer, ``outside`` traded beyond
    them. ``effective_spread`` is twice the distance from the midpoint,
    weighted by size.
    """
    prepared = materialize(prepared)
    t = trades(prepared).where("exchange IS NOT NULL").select(*STREAM, "seq", "underlying", "exchange", "bid_size", "bid_price")
    t = as_of(t, nbbo(prepared).select(*STREAM, "seq", "nbb", "nbo"), STREAM, "seq", ["nbb", "nbo"])
    priced = F.coalesce((F.col("nbb") > 0) & (F.col("nbo") < INF), F.lit(False))
    size = F.when(priced, F.col("bid_size")).cast("long")
    apart = F.abs(2 * F.col("bid_price") - F.col("nbb") - F.col("nbo"))
    return t.groupBy("date", "underlying", "exchange").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("bid_size").cast("long").alias("contracts"),
        F.count_if(priced).alias("priced"),
        F.count_if(priced & (F.col("nbb") >= F.col("nbo"))).alias("crossed"),
        F.count_if(priced & (F.col("nbb") < F.col("nbo")) & ((F.col("bid_price") < F.col("nbb")) | (F.col("bid_price") > F.col("nbo")))).alias("outside"),
        F.round(F.try_divide(F.sum(size * apart), F.sum(size)), 10).alias("effective_spread"),
    )


def best_price_presence(ticks: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per day, underlying and exchange: how long it stood at the best bid and offer, with others or alone.

    A state lasts from its step's time, the latest of its quotes, to that of
    the next step; the last one of a day lasts no time. Steps that go back in
    time count as none. A contract with several underlyings on a day belongs
    to the least. Repeats needn't be taken out of ``prepared``.
    """
    best = timed_steps(prepared)
    lasts = F.greatest(F.coalesce(F.col("until") - F.col("time"), F.lit(0)), F.lit(0))
    alone = lambda flags: F.length(F.replace(flags, F.lit("0"), F.lit(""))) == 1
    # The flags tell who stands at the best prices, so states sum up by their flags before any row is made for an exchange.
    states = best.groupBy(*STREAM, F.when(F.col("nbb") > 0, F.col("nbb_ex")).alias("bids"), F.when(F.col("nbo") < INF, F.col("nbo_ex")).alias("offers")).agg(F.sum(lasts).alias("us"))
    exchanges = exchange_names(prepared)
    each = states.join(exchanges, STREAM).select(*STREAM, "bids", "offers", "us", F.posexplode("names").alias("place", "exchange"))
    at = lambda flags: F.coalesce(F.substr(flags, F.col("place") + 1, F.lit(1)) == "1", F.lit(False))
    total = lambda found: F.sum(F.when(found, F.col("us")).otherwise(0))
    own = ticks.groupBy(*STREAM).agg(F.min("underlying").alias("underlying"))
    return each.join(own, STREAM).groupBy("date", "underlying", "exchange").agg(
        F.sum("us").alias("total_us"), total(at("bids")).alias("bid_us"), total(at("offers")).alias("offer_us"),
        total(at("bids") & alone(F.col("bids"))).alias("sole_bid_us"), total(at("offers") & alone(F.col("offers"))).alias("sole_offer_us"),
    )


def trade_minute_bars(prepared: DataFrame) -> DataFrame:
    """Open, high, low and close price, count, volume and average price of a contract's trades in each minute that has any."""
    t = trades(prepared).where(day_of("date").isNotNull())
    size = F.col("bid_size").cast("long")
    bars = t.groupBy(*STREAM, minute_floor_us("time").alias("_minute")).agg(
        F.min_by("bid_price", _order()).alias("open"), F.max("bid_price").alias("high"), F.min("bid_price").alias("low"),
        F.max_by("bid_price", _order()).alias("close"), F.count(F.lit(1)).alias("trades"), F.sum(size).alias("volume"),
        F.try_divide(F.sum(size * F.col("bid_price")), F.sum(size)).alias("vwap"),
    )
    return bars.select(*STREAM, at_time("date", "_minute").alias("minute"), "open", "high", "low", "close", "trades", "volume", "vwap")


#: Underlying, expiry, call or put, and strike in a contract's symbol.
CONTRACT = r"^([^_]+)_([0-9]{6})([CP])([0-9]+(?:[.][0-9]+)?)\z"


def option_chain_close(prepared: DataFrame) -> DataFrame:
    """Per day, underlying, expiry and strike: the last quote and the volume of its calls and its puts, side by side."""
    part = lambda i: F.regexp_extract("symbol", CONTRACT, i)
    rows = prepared.where(F.col("symbol").rlike(CONTRACT)).withColumns({
        "_underlying": part(1), "expiry": day_of(F.concat(F.lit("20"), part(2))), "_side": part(3), "strike": part(4).cast("double"),
    }).where("expiry IS NOT NULL")
    columns = []
    for name, letter in (("call", "C"), ("put", "P")):
        own = F.col("_side") == letter
        last = F.max_by(F.struct("bid_price", "ask_price"), F.when(own & (F.col("type") == QUOTE), _order()))
        volume = F.sum(F.when(own & (F.col("type") == TRADE), F.col("bid_size")).otherwise(0)).cast("long")
        columns += [last.alias(f"_{name}"), volume.alias(f"{name}_volume")]
    chain = rows.groupBy("date", F.col("_underlying").alias("underlying"), "expiry", "strike").agg(*columns)
    quote = lambda name: [F.col(f"_{name}.{side}_price").alias(f"{name}_{side}") for side in ("bid", "ask")]
    return chain.select("date", "underlying", "expiry", "strike", *quote("call"), "call_volume", *quote("put"), "put_volume")


def implied_volatility(chain: DataFrame) -> DataFrame:
    """The implied volatility of each strike, from the closing quotes of an option chain (see :func:`option_chain_close`).

    A quote counts if it has a bid and isn't crossed; its price is the middle.
    An expiry's forward comes from the strike at which call and put prices are
    closest (the lower one of two), and each strike is priced by the option
    that is out of the money there. Expiries that have no such strike, or are
    over on the day, are left out.
    """
    bid, ask = (lambda name: F.col(f"{name}_bid")), (lambda name: F.col(f"{name}_ask"))
    middle = lambda name: F.when((bid(name) > 0) & (ask(name) >= bid(name)), (bid(name) + ask(name)) / 2)
    days = F.date_diff("expiry", day_of("date"))
    rows = chain.where(days > 0).select("date", "underlying", "expiry", "strike", middle("call").alias("call"), middle("put").alias("put"), (days / 365).alias("years"))
    apart = F.col("call") - F.col("put")
    # An expiry has as many rows as strikes, however many ticks these had.
    expiry = Window.partitionBy("date", "underlying", "expiry")
    nearest = F.when(apart.isNotNull(), F.struct(F.round(F.abs(apart), 6), "strike"))
    rows = rows.withColumn("forward", F.min_by(F.round(F.col("strike") + apart, 6), nearest).over(expiry))
    side = F.when(F.col("strike") < F.col("forward"), "P").otherwise("C")
    priced = rows.where("forward IS NOT NULL").withColumn("side", side).withColumn("price", F.when(F.col("side") == "P", F.col("put")).otherwise(F.col("call")))
    iv = volatility.implied_volatility("forward", "strike", F.col("side") == "C", "price", "years")
    return priced.where("price IS NOT NULL").select("date", "underlying", "expiry", "strike", "forward", "side", "price", iv.alias("iv"))


# Reference SQL (DuckDB) over ``option_ticks``.
_NBBO_CTE = f"WITH best AS ({NBBO_SQL}), prepared AS ({PREPARED_CTE_SQL} SELECT * FROM prep)"
EXECUTION_QUALITY_SQL = _NBBO_CTE + """,
priced AS (
  SELECT t.*, b.nbb, b.nbo, coalesce(b.nbb > 0 AND b.nbo < 'Infinity'::DOUBLE, false) AS ok
  FROM (SELECT * FROM prepared WHERE type = 'FT' AND exchange IS NOT NULL) t
  ASOF LEFT JOIN best b ON t.date = b.date AND t.product = b.product AND t.seq > b.seq)
SELECT date, underlying, exchange, count(*) AS trades, CAST(sum(bid_size) AS BIGINT) AS contracts,
       count(*) FILTER (WHERE ok) AS priced, count(*) FILTER (WHERE ok AND nbb >= nbo) AS crossed,
       count(*) FILTER (WHERE ok AND nbb < nbo AND (bid_price < nbb OR bid_price > nbo)) AS outside,
       round(sum(bid_size * abs(2 * bid_price - nbb - nbo)) FILTER (WHERE ok) / nullif(sum(bid_size) FILTER (WHERE ok), 0), 10) AS effective_spread
FROM priced GROUP BY ALL"""
BEST_PRICE_PRESENCE_SQL = _NBBO_CTE + f""",
carried AS ({EXCHANGE_QUOTE_CARRY_SQL}),
timed AS (SELECT date, product, seq, max(time) AS time FROM prepared WHERE type = 'F@' AND exchange IS NOT NULL GROUP BY ALL),
lasting AS (SELECT b.date, b.product, b.seq, nbb, nbo, greatest(coalesce(n.time - t.time, 0), 0) AS us
            FROM best b JOIN timed t USING (date, product, seq)
            LEFT JOIN timed n ON n.date = b.date AND n.product = b.product AND n.seq = b.next_seq),
stands AS (SELECT date, product, seq, exchange, us, nbb > 0 AND bid_price = nbb AS bid, nbo < 'Infinity'::DOUBLE AND ask_price = nbo AS offer
       FROM carried JOIN lasting USING (date, product, seq)),
shared AS (SELECT *, count(*) FILTER (WHERE bid) OVER (PARTITION BY date, product, seq) AS bids,
                  count(*) FILTER (WHERE offer) OVER (PARTITION BY date, product, seq) AS offers FROM stands),
own AS (SELECT date, product, min(underlying) AS underlying FROM option_ticks GROUP BY ALL)
SELECT date, underlying, exchange, CAST(sum(us) AS BIGINT) AS total_us,
       CAST(sum(CASE WHEN bid THEN us ELSE 0 END) AS BIGINT) AS bid_us, CAST(sum(CASE WHEN offer THEN us ELSE 0 END) AS BIGINT) AS offer_us,
       CAST(sum(CASE WHEN bid AND bids = 1 THEN us ELSE 0 END) AS BIGINT) AS sole_bid_us,
       CAST(sum(CASE WHEN offer AND offers = 1 THEN us ELSE 0 END) AS BIGINT) AS sole_offer_us
FROM shared JOIN own USING (date, product) GROUP BY date, underlying, exchange"""
TRADE_MINUTE_BARS_SQL = PREPARED_CTE_SQL + f""",
t AS (SELECT *, try_strptime(date, '%Y%m%d') + to_microseconds(time // 60000000 * 60000000) AS minute,
             row_number() OVER (PARTITION BY date, product, time // 60000000 ORDER BY {STREAM_ORDER_SQL}) AS up,
             count(*) OVER (PARTITION BY date, product, time // 60000000) AS n
      FROM prep WHERE type = 'FT' AND regexp_full_match(date, '[0-9]{{8}}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date)
SELECT date, product, minute, max(bid_price) FILTER (WHERE up = 1) AS open, max(bid_price) AS high, min(bid_price) AS low,
       max(bid_price) FILTER (WHERE up = n) AS close, count(*) AS trades, CAST(sum(bid_size) AS BIGINT) AS volume,
       sum(bid_size * bid_price) / nullif(sum(bid_size), 0) AS vwap
FROM t GROUP BY date, product, minute"""
OPTION_CHAIN_CLOSE_SQL = PREPARED_CTE_SQL + f""",
parts AS (SELECT *, regexp_extract(symbol, '^([^_]+)_([0-9]{{6}})([CP])([0-9]+([.][0-9]+)?)$', ['u', 'e', 's', 'k']) AS p
          FROM prep WHERE regexp_full_match(symbol, '[^_]+_[0-9]{{6}}[CP][0-9]+([.][0-9]+)?')),
rows AS (SELECT * EXCLUDE (underlying), p.u AS underlying, try_strptime('20' || p.e, '%Y%m%d') AS day, p.s AS side, CAST(p.k AS DOUBLE) AS strike
         FROM parts WHERE strftime(try_strptime('20' || p.e, '%Y%m%d'), '%Y%m%d') = '20' || p.e),
numbered AS (SELECT *, row_number() OVER (PARTITION BY date, underlying, day, strike, side, type ORDER BY {STREAM_ORDER_SQL}) AS up,
                    count(*) OVER (PARTITION BY date, underlying, day, strike, side, type) AS n FROM rows)
SELECT date, underlying, CAST(day AS DATE) AS expiry, strike, """ + ", ".join(
    f"""max(bid_price) FILTER (WHERE side = '{letter}' AND type = 'F@' AND up = n) AS {name}_bid,
       max(ask_price) FILTER (WHERE side = '{letter}' AND type = 'F@' AND up = n) AS {name}_ask,
       CAST(coalesce(sum(bid_size) FILTER (WHERE side = '{letter}' AND type = 'FT'), 0) AS BIGINT) AS {name}_volume"""
    for name, letter in (("call", "C"), ("put", "P"))
) + """
FROM numbered GROUP BY date, underlying, day, strike"""
