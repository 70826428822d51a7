"""Equity trade report: each eligible trade against the quotes of its own exchange.

In scope are all quotes and the trades with condition I, S, a or j, each
read within its exchange's stream of a contract's day. Every trade finds a
reference quote ``q1`` a fixed number of quotes back, the start of the price
level it traded against (``q5``, with the quote before it), the best-price
state two steps before ``q5``, and the quotes around ``q1``.

The backward walk that finds the level start is replaced by running values
over the exchange stream: for each quote, the latest earlier position where
the side price changed and where the condition left the allowed set. A trade
then reads them at ``q1``, so no row walks the stream. Streams of ordinary
length are shuffled once and read whole; only in longer ones are the quotes
that a trade names fetched by equi-joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators.prep import (
    PREPARED_COLUMNS, PREPARED_CTE_SQL, QUOTE, STREAM, STREAM_ORDER, STREAM_ORDER_SQL, TRADE,
)
from ticksmith.operators.sequence import Run, add_chunks, by_length, lookup, materialize, nth, running_many, starts_anew, whole_streams
from ticksmith.plans.nbbo import NBBO_SQL, best_prices, nbbo_before

# Trade conditions the report keeps.
ELIGIBLE_CONDITIONS = ["I", "S", "a", "j"]
# Exchanges whose reference quote is the second latest before the trade; others use the latest.
SECOND_QUOTE_EXCHANGES = ["C", "E", "W", "Z", "H", "I", "J", "Q", "T", "X"]
# Context offsets around q1, in quotes of the exchange stream.
CONTEXT_OFFSETS = [-5, -4, -3, -2, -1, 1, 2, 3, 4]
QUOTE_FIELDS = ["seq", "time", "bid_size", "bid_price", "ask_size", "ask_price", "condition"]
REPORT_FIELDS = ["time", "bid_size", "bid_price", "ask_size", "ask_price", "condition"]
EXCHANGE_STREAM = [*STREAM, "exchange"]
# Stand-in for a null condition, so that it differs from every written value.
NULL_CONDITION = "\u0000"


def equity_scope(prepared: DataFrame) -> DataFrame:
    """Quotes and eligible trades with an exchange; ``xqn`` counts the exchange's quotes so far."""
    rows = _scope_chunked(prepared)
    return rows.select(*prepared.columns, "xqn")


def _in_scope(prepared: DataFrame) -> DataFrame:
    is_quote = F.col("type") == F.lit(QUOTE)
    eligible = (F.col("type") == F.lit(TRADE)) & F.col("condition").isin(*ELIGIBLE_CONDITIONS)
    return prepared.filter((is_quote | eligible) & F.col("exchange").isNotNull())


def _scope_chunked(prepared: DataFrame) -> DataFrame:
    is_quote = F.col("type") == F.lit(QUOTE)
    rows = _in_scope(prepared)
    rows = add_chunks(materialize(rows), EXCHANGE_STREAM, "seq")
    return materialize(running_many(rows, EXCHANGE_STREAM, STREAM_ORDER, [
        Run("_xn", F.lit(1)), Run("xqn", is_quote.cast("long")),
    ]))


def _quotes_of(scope: DataFrame) -> DataFrame:
    return scope.filter(F.col("type") == F.lit(QUOTE))


def _trades_of(scope: DataFrame) -> DataFrame:
    return scope.filter(F.col("type") == F.lit(TRADE))


def _keys(*extra: str | Column) -> list[Column]:
    return [F.col(c) for c in EXCHANGE_STREAM] + [F.col(e) if isinstance(e, str) else e for e in extra]


def _q1(scope: DataFrame) -> DataFrame:
    trades = _trades_of(scope)
    k = F.when(F.col("exchange").isin(*SECOND_QUOTE_EXCHANGES), F.lit(2)).otherwise(F.lit(1))
    trades = trades.withColumn("_q1_xqn", F.when(F.col("xqn") - k + 1 >= 1, F.col("xqn") - k + 1))
    return trades


def equity_q1(prepared: DataFrame) -> DataFrame:
    """For each eligible trade, the k-th latest quote before it on its exchange (k = 2 or 1)."""
    scope = _scope_chunked(prepared)
    trades = _q1(scope)
    out = lookup(trades, _quotes_of(scope), _keys("_q1_xqn"), [*EXCHANGE_STREAM, "xqn"], ["seq"], "q1_")
    return out.select(*STREAM, F.col("seq").alias("trade_seq"), "exchange", "q1_seq")


def _level_marks(scope: DataFrame) -> DataFrame:
    """Per quote: latest earlier positions where bid, ask or condition runs broke (0 = none)."""
    q = _quotes_of(scope)
    cond = F.coalesce(F.col("condition"), F.lit(NULL_CONDITION))
    q = q.withColumn("_cond", cond)
    not_c = F.col("_cond") != "C"
    q = running_many(q, EXCHANGE_STREAM, STREAM_ORDER, [
        Run("_prev", F.struct("bid_price", "ask_price", "_cond", "xqn"), how="last", inclusive=False),
        Run("_not_a", F.when(F.col("_cond") != "A", F.col("xqn")), how="last"),
        Run("_not_c", F.when(not_c, F.col("xqn")), how="last"),
        # Over quotes that are not C: the latest earlier one, to find runs of equal condition.
        Run("_prev_nc", F.when(not_c, F.struct("_cond", "xqn")), how="last", inclusive=False),
    ])
    bid_change = F.col("_prev").isNull() | (F.col("_prev.bid_price") != F.col("bid_price"))
    ask_change = F.col("_prev").isNull() | (F.col("_prev.ask_price") != F.col("ask_price"))
    run_start = not_c & (F.col("_prev_nc").isNull() | (F.col("_prev_nc._cond") != F.col("_cond")))
    q = running_many(q, EXCHANGE_STREAM, STREAM_ORDER, [
        Run("_bid_brk", F.when(bid_change, F.col("xqn") - 1), how="last"),
        Run("_ask_brk", F.when(ask_change, F.col("xqn") - 1), how="last"),
        Run("_other_brk", F.when(run_start, F.coalesce(F.col("_prev_nc.xqn"), F.lit(0))), how="last"),
    ])
    cond_brk = (
        F.when(F.col("_cond") == "A", F.col("_not_a"))
        .when(F.col("_cond") == "C", F.col("_not_c"))
        .otherwise(F.col("_other_brk"))
    )
    return q.select(
        *EXCHANGE_STREAM, "xqn", "seq", "bid_price", "ask_price", "condition",
        F.coalesce(F.col("_bid_brk"), F.lit(0)).alias("bid_brk"),
        F.coalesce(F.col("_ask_brk"), F.lit(0)).alias("ask_brk"),
        F.coalesce(cond_brk, F.lit(0)).alias("cond_brk"),
    )


def _q1_marks(scope: DataFrame) -> DataFrame:
    """Trades with their q1 quote's level marks, traded side and the position that broke the level."""
    trades = _q1(scope)
    marks = _level_marks(scope)
    t = lookup(trades, marks, _keys("_q1_xqn"), [*EXCHANGE_STREAM, "xqn"],
               ["seq", "bid_price", "ask_price", "bid_brk", "ask_brk", "cond_brk"], "q1_")
    side = (
        F.when(F.col("bid_price") == F.col("q1_bid_price"), F.lit("bid"))
        .when(F.col("bid_price") == F.col("q1_ask_price"), F.lit("ask"))
    )
    t = t.withColumn("side", F.when(F.col("q1_seq").isNotNull(), side))
    price_brk = F.when(F.col("side") == "bid", F.col("q1_bid_brk")).otherwise(F.col("q1_ask_brk"))
    brk = F.greatest(price_brk, F.col("q1_cond_brk"))
    return t.withColumn("_before_xqn", F.when(F.col("side").isNotNull() & (brk > 0), brk))


def _q5(scope: DataFrame) -> DataFrame:
    t = _q1_marks(scope)
    quotes = _quotes_of(scope)
    fields = ["seq", *REPORT_FIELDS]
    t = lookup(t, quotes, _keys("_before_xqn"), [*EXCHANGE_STREAM, "xqn"], fields, "before_q5_")
    t = lookup(t, quotes, _keys(F.col("_before_xqn") + 1), [*EXCHANGE_STREAM, "xqn"], fields, "q5_")
    return t


def _near(rows: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Each trade in scope with the quotes of its exchange around it: ``k1`` is the last one before it, ``n1`` the next one.

    Streams are read whole, each in one task and in one order, so they are
    shuffled and sorted once. A quote says where the runs of its bid, its ask
    and its condition broke: the count of quotes up to there (``brk``), the
    quote that broke the run and the one after it.
    """
    is_quote = F.col("type") == F.lit(QUOTE)
    so_far = Window.partitionBy(*EXCHANGE_STREAM).orderBy(*[F.col(c).asc_nulls_first() for c in STREAM_ORDER]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = lambda column, k: nth(column, k, EXCHANGE_STREAM, STREAM_ORDER)
    latest = lambda value: F.last(value, ignorenulls=True).over(so_far)
    place = lambda brk, broke, start: F.struct(brk.cast("long").alias("brk"), F.col(broke).alias("before"), F.col(start).alias("start"))
    rows = rows.dropna("any", subset=STREAM).repartition(*EXCHANGE_STREAM).withColumn("xqn", F.sum(is_quote.cast("long")).over(so_far))
    rows = rows.withColumn("_quote", F.when(is_quote, F.struct(*QUOTE_FIELDS))).withColumns({"_prev": at("_quote", -1), "_next": at("_quote", 1)})
    cond = F.coalesce(F.col("condition"), F.lit(NULL_CONDITION))
    own = place(F.col("xqn"), "seq", "_next.seq")
    rows = rows.withColumn("_nc", F.when(is_quote & (cond != "C"), F.struct(cond.alias("cond"), own.alias("place"))))
    rows = rows.withColumn("_prev_nc", at("_nc", -1))
    changed = lambda price: is_quote & (F.col("_prev").isNull() | (F.col(f"_prev.{price}") != F.col(price)))
    run_start = F.col("_nc").isNotNull() & (F.col("_prev_nc").isNull() | (F.col("_prev_nc.cond") != cond))
    broke = place(F.col("xqn") - 1, "_prev.seq", "seq")
    other = place(F.coalesce("_prev_nc.place.brk", F.lit(0)), "_prev_nc.place.before", "_prev_nc.place.start")
    rows = rows.withColumns({
        "_bid": latest(F.when(changed("bid_price"), broke)), "_ask": latest(F.when(changed("ask_price"), broke)),
        "_not_a": latest(F.when(is_quote & (cond != "A"), own)), "_not_c": latest(F.col("_nc.place")), "_other": latest(F.when(run_start, other)),
    })
    by_condition = F.when(cond == "A", F.col("_not_a")).when(cond == "C", F.col("_not_c")).otherwise(F.col("_other"))
    rows = rows.withColumn("_quote", F.when(is_quote, F.struct(*QUOTE_FIELDS, "_bid", "_ask", by_condition.alias("_cond"))))
    around = {f"k{i}": at("_quote", -i) for i in range(1, before + 1)} | {f"n{i}": at("_quote", i) for i in range(1, after + 1)}
    return rows.select(*PREPARED_COLUMNS, "_quote").withColumns(around).where(F.col("type") == F.lit(TRADE)).drop("_quote")


def _level_starts(rows: DataFrame) -> DataFrame:
    """The rows of :func:`equity_q5` from the rows in scope."""
    columns = [*STREAM, F.col("seq").alias("trade_seq"), "side", "before_q5_seq", "q5_seq"]

    def whole(some: DataFrame) -> DataFrame:
        t = _near(some, 2).withColumn("q1", F.when(F.col("exchange").isin(*SECOND_QUOTE_EXCHANGES), F.col("k2")).otherwise(F.col("k1")))
        t = t.withColumn("side", F.when(F.col("bid_price") == F.col("q1.bid_price"), F.lit("bid")).when(F.col("bid_price") == F.col("q1.ask_price"), F.lit("ask")))
        t = t.withColumn("_price", F.when(F.col("side") == "bid", F.col("q1._bid")).otherwise(F.col("q1._ask")))
        later = F.coalesce("_price.brk", F.lit(0)) >= F.coalesce("q1._cond.brk", F.lit(0))
        t = t.withColumn("_broke", F.when(later, F.col("_price")).otherwise(F.col("q1._cond")))
        found = F.col("side").isNotNull() & (F.col("_broke.brk") > 0)
        return t.withColumns({"before_q5_seq": F.when(found, F.col("_broke.before")), "q5_seq": F.when(found, F.col("_broke.start"))}).select(*columns)

    return by_length(rows, EXCHANGE_STREAM, whole, lambda some: _q5(_scope_chunked(some)).select(*columns))


def equity_q5(prepared: DataFrame) -> DataFrame:
    """Where the quoted level each trade hit began: ``before_q5`` broke the run, ``q5`` started it."""
    return _level_starts(materialize(_in_scope(prepared)))


def _broke(quotes: pa.Table, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each quote, how many quotes its exchange had when the run of its bid, its ask and its condition last broke (0: never)."""
    at, begin = np.arange(len(stream)), np.searchsorted(stream, stream)

    def latest(found: np.ndarray) -> np.ndarray:
        last = np.maximum.accumulate(np.where(found, at, -1))
        return np.where(last >= begin, last - begin + 1, 0)

    def price(column: str) -> np.ndarray:
        values, new = quotes[column].to_numpy(), at == begin
        new[1:] |= values[1:] != values[:-1]
        return latest(new) - 1

    names = quotes["condition"].combine_chunks().fill_null(NULL_CONDITION).dictionary_encode()
    condition, a, c = names.indices.to_numpy(), *(names.dictionary.index(x).as_py() for x in ("A", "C"))
    # Among quotes that aren't C, a run breaks at the last one before it.
    others = np.flatnonzero(condition != c)
    new, before = np.ones(len(others), dtype=bool), np.zeros(len(others), dtype=np.int64)
    same = stream[others[1:]] == stream[others[:-1]]
    new[1:] = ~same | (condition[others[1:]] != condition[others[:-1]])
    before[1:] = np.where(same, (at - begin)[others[:-1]] + 1, 0)
    run = np.zeros(len(at), dtype=np.int64)
    run[others] = before[np.maximum.accumulate(np.where(new, np.arange(len(others)), 0))]
    return price("bid_price"), price("ask_price"), np.where(condition == a, latest(condition != a), np.where(condition == c, latest(condition != c), run))


def _traded(offsets: list[int], steps: int = 2) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each trade with the quotes it names and the best prices ``steps`` steps before its ``q5``, from whole streams sorted by exchange and order."""

    def traded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_streams(batches, STREAM):
            is_quote = pc.equal(rows["type"], QUOTE).to_numpy()
            quotes, trades = rows.filter(pa.array(is_quote)), rows.filter(pa.array(~is_quote))
            if not len(trades):
                continue
            stream, own = (np.cumsum(starts_anew(rows, part)) - 1 for part in (STREAM, EXCHANGE_STREAM))
            first, end = (np.searchsorted(own[is_quote], own[~is_quote], side) for side in ("left", "right"))
            back = np.where(pc.is_in(trades["exchange"], pa.array(SECOND_QUOTE_EXCHANGES)).to_numpy(), 2, 1)
            q1 = np.cumsum(is_quote)[~is_quote] - back
            q1 = np.where(q1 >= first, q1, -1)
            # Place -1 stands for no quote; the value added at the end is read there and never used.
            at_q1 = lambda values: np.append(values, 0)[q1]
            bid, ask, condition = map(at_q1, _broke(quotes, own[is_quote]))
            price = trades["bid_price"].to_numpy()
            on_bid, on_ask = (price == at_q1(quotes[f"{side}_price"].to_numpy()) for side in ("bid", "ask"))
            broke = np.maximum(np.where(on_bid, bid, ask), condition)
            found = (q1 >= 0) & (on_bid | on_ask) & (broke > 0)
            places = {"before_q5": np.where(found, first + broke - 1, -1), "q5": np.where(found, first + broke, -1)}
            for o in offsets:
                places[f"q_t{o:+d}"] = np.where((q1 >= 0) & (q1 + o >= first) & (q1 + o < end), q1 + o, -1)
            shown = [pa.StructArray.from_arrays(
                [quotes[f].combine_chunks().take(pa.array(at, mask=at < 0)) for f in QUOTE_FIELDS], QUOTE_FIELDS, mask=pa.array(at < 0)
            ) for at in places.values()]
            best = [pa.nulls(len(trades), t) for t in (pa.float64(), pa.float64(), pa.string(), pa.string())]
            if len(quotes):
                # Quotes of an exchange are in order already, so sorting by place keeps their order.
                order = np.lexsort((quotes["seq"].to_numpy(), stream[is_quote]))
                ordered = quotes.select(["seq", "exchange", "bid_price", "ask_price"]).take(pa.array(order))
                state = best_prices(
                    stream[is_quote][order], ordered["seq"].to_numpy(), ordered["exchange"].combine_chunks(), ordered["bid_price"].to_numpy(), ordered["ask_price"].to_numpy()
                )
                step = np.empty(len(order), dtype=np.int64)
                step[order] = np.searchsorted(state.last, np.arange(len(order)))
                step = step[places["q5"]]
                known = found & (state.first[step] >= steps)
                at = pa.array(step - steps, mask=~known)
                best = [pa.array(x, t.type).take(at) for x, t in zip((state.nbb, state.nbo, state.nbb_ex, state.nbo_ex), best)]
            yield pa.RecordBatch.from_arrays([*(trades[c].combine_chunks() for c in TRADE_FIELDS), *shown, *best], [*TRADE_FIELDS, *places, "nbb", "nbo", "nbb_ex", "nbo_ex"])

    return traded


#: What is told of a trade itself.
TRADE_FIELDS = [*STREAM, "seq", "time", "bid_size", "bid_price", "exchange", "condition"]


def _read_whole(rows: DataFrame, offsets: list[int]) -> DataFrame:
    """The trades among the rows in scope with their ``q5``, the quote before it, the best prices and the quotes at ``offsets`` from ``q1``."""
    order = [c for c in STREAM_ORDER if c != "exchange"]
    kind = rows.select(F.struct(*QUOTE_FIELDS)).schema[0].dataType.simpleString()
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*TRADE_FIELDS).schema]
    fields += [f"`{slot}` {kind}" for slot in ("before_q5", "q5", *(f"q_t{o:+d}" for o in offsets))]
    rows = rows.dropna("any", subset=STREAM).repartition(*STREAM).sortWithinPartitions(*EXCHANGE_STREAM, *order)
    return rows.mapInArrow(_traded(offsets), ", ".join([*fields, "nbb double, nbo double, nbb_ex string, nbo_ex string"]))


def equity_q5_nbbo(prepared: DataFrame) -> DataFrame:
    """Best-price state two quote steps before each trade's ``q5`` (as the report keeps it)."""
    columns = [*STREAM, "trade_seq", "q5_seq", "nbb", "nbo", "nbb_ex", "nbo_ex"]

    def whole(some: DataFrame) -> DataFrame:
        t = _read_whole(some, []).where("q5 IS NOT NULL")
        return t.withColumns({"trade_seq": F.col("seq"), "q5_seq": F.col("q5.seq")}).select(*columns)

    def cut(some: DataFrame) -> DataFrame:
        t = _level_starts(some).filter(F.col("q5_seq").isNotNull()).select(*STREAM, "trade_seq", "q5_seq")
        return nbbo_before(_quotes_for_nbbo(some), t, "q5_seq", steps=2).select(*columns)

    return by_length(materialize(_in_scope(prepared)), STREAM, whole, cut)


def _context_long(scope: DataFrame) -> DataFrame:
    trades = _q1(scope)
    trades = lookup(trades, _quotes_of(scope), _keys("_q1_xqn"), [*EXCHANGE_STREAM, "xqn"], ["seq"], "q1_")
    trades = trades.filter(F.col("q1_seq").isNotNull())
    offsets = F.array(*[F.lit(o) for o in CONTEXT_OFFSETS])
    t = trades.select(*EXCHANGE_STREAM, "_xn", F.col("seq").alias("trade_seq"), "_q1_xqn",
                      F.explode(offsets).alias("offset"))
    return lookup(t, _quotes_of(scope), _keys(F.col("_q1_xqn") + F.col("offset")),
                  [*EXCHANGE_STREAM, "xqn"], QUOTE_FIELDS, "c_", how="inner")


def equity_context(prepared: DataFrame) -> DataFrame:
    """Quotes 5 before to 4 after each trade's ``q1`` on its exchange, one row per offset that exists."""
    def whole(some: DataFrame) -> DataFrame:
        def around(q1: int) -> Column:
            quote = lambda o: f"k{q1 - o}" if o < q1 else f"n{o - q1 + 1}"
            found = [F.struct(F.lit(o).alias("offset"), *[F.col(f"{quote(o)}.{f}").alias(f"c_{f}") for f in QUOTE_FIELDS]) for o in CONTEXT_OFFSETS]
            return F.when(F.col(f"k{q1}").isNotNull(), F.array(*found))

        t = _near(some, 2 - CONTEXT_OFFSETS[0], CONTEXT_OFFSETS[-1])
        second = F.col("exchange").isin(*SECOND_QUOTE_EXCHANGES)
        t = t.select(*STREAM, F.col("seq").alias("trade_seq"), F.inline(F.when(second, around(2)).otherwise(around(1))))
        return t.where("c_seq IS NOT NULL")

    columns = [*STREAM, "trade_seq", "offset", *[f"c_{f}" for f in QUOTE_FIELDS]]
    ctx = by_length(materialize(_in_scope(prepared)), EXCHANGE_STREAM, whole, lambda some: _context_long(_scope_chunked(some)).select(*columns))
    return ctx.select(
        *STREAM, "trade_seq", F.col("offset").cast("int").alias("offset"),
        *[F.col(f"c_{f}").alias(f) for f in QUOTE_FIELDS],
    )


def trade_fill_check(prepared: DataFrame) -> DataFrame:
    """Flag eligible trades that visibly consumed the quote before them on their exchange."""
    scope = _scope_chunked(prepared)
    row = F.struct("type", "bid_size", "bid_price", "ask_size", "ask_price")
    s = running_many(scope, EXCHANGE_STREAM, STREAM_ORDER, [
        Run("_prev", row, how="last", inclusive=False),
        Run("_next", row, how="last", inclusive=False, reverse=True),
    ])
    t = _trades_of(s)
    p, z = F.col("bid_price"), F.col("bid_size")
    prev, nxt = F.col("_prev"), F.col("_next")
    both_quotes = (
        prev.isNotNull() & nxt.isNotNull()
        & (F.col("_prev.type") != F.lit(TRADE)) & (F.col("_next.type") != F.lit(TRADE))
    )
    filled = (
        ((p == F.col("_prev.bid_price")) & (p == F.col("_next.bid_price"))
         & (F.col("_next.bid_size") + z == F.col("_prev.bid_size")))
        | ((p == F.col("_prev.ask_price")) & (p == F.col("_next.ask_price"))
           & (F.col("_next.ask_size") + z == F.col("_prev.ask_size")))
        | ((p != F.col("_next.bid_price")) & (z == F.col("_prev.bid_size")) & (p == F.col("_prev.bid_price")))
        | ((p != F.col("_next.ask_price")) & (z == F.col("_prev.ask_size")) & (p == F.col("_prev.ask_price")))
    )
    result = F.when(both_quotes, F.coalesce(filled, F.lit(False))).otherwise(F.lit(False))
    return t.select(*STREAM, F.col("seq").alias("trade_seq"), result.alias("filled"))


def equity_fill_rate(prepared: DataFrame) -> DataFrame:
    """Per contract and day: eligible trades and the share that visibly consumed the quote before them."""
    checks = trade_fill_check(prepared)
    return checks.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(F.col("filled").cast("double")).alias("fill_rate"),
    )


def _quotes_for_nbbo(scope: DataFrame) -> DataFrame:
    """The scope's quotes as typed ticks: every quote with an exchange is in scope, so best prices need no second scan."""
    return _quotes_of(scope).select(*PREPARED_COLUMNS)


# Report slots fetched by position on the trade's exchange: the level start, the quote before it,
# and the context quotes around q1.
SLOTS = ["before_q5", "q5", *[f"q_t{o:+d}" for o in CONTEXT_OFFSETS]]


def _fetched(rows: DataFrame) -> DataFrame:
    """The trades of :func:`_read_whole` for streams that are cut.

    Every quote the report shows is found by its position on the trade's
    exchange, so all eleven are fetched with one equi-join of (trade, slot,
    position) rows against the quotes, then laid out per trade.
    """
    scope = _scope_chunked(rows)
    t = _q1_marks(scope)
    q1 = F.col("_q1_xqn")
    slots = F.array(
        F.struct(F.lit("before_q5").alias("slot"), F.col("_before_xqn").alias("pos")),
        F.struct(F.lit("q5").alias("slot"), (F.col("_before_xqn") + 1).alias("pos")),
        *[F.struct(F.lit(f"q_t{o:+d}").alias("slot"), F.when(F.col("q1_seq").isNotNull(), q1 + o).alias("pos"))
          for o in CONTEXT_OFFSETS],
    )
    targets = t.select(*EXCHANGE_STREAM, "_xn", F.explode(slots).alias("_s")).select(
        *EXCHANGE_STREAM, "_xn", F.col("_s.slot").alias("slot"), F.col("_s.pos").alias("pos"),
    ).filter(F.col("pos").isNotNull())
    got = lookup(targets, _quotes_of(scope), _keys("pos"), [*EXCHANGE_STREAM, "xqn"],
                 QUOTE_FIELDS, "x_", how="inner")
    fields = F.struct(*[F.col(f"x_{f}").alias(f) for f in QUOTE_FIELDS])
    wide = got.groupBy(*EXCHANGE_STREAM, "_xn").pivot("slot", SLOTS).agg(F.first(fields))
    t = t.join(wide, [*EXCHANGE_STREAM, "_xn"], "left").withColumn("q5_seq", F.col("q5.seq"))
    t = nbbo_before(_quotes_for_nbbo(scope), t, "q5_seq", steps=2)
    return t.select(*TRADE_FIELDS, *[f"`{slot}`" for slot in SLOTS], "nbb", "nbo", "nbb_ex", "nbo_ex")


def equity_report(prepared: DataFrame) -> DataFrame:
    """The equity trade report: per eligible trade, q5, before_q5, q5's best prices and nine context quotes.

    ``prepared`` is read twice, so it should be a stored table.
    """
    t = by_length(_in_scope(prepared), STREAM, lambda some: _read_whole(some, CONTEXT_OFFSETS), _fetched)
    context_cols = [
        F.col(f"`q_t{o:+d}`.{f}").alias(f"q_t{o:+d}_{f}") for o in CONTEXT_OFFSETS for f in REPORT_FIELDS
    ]
    return t.select(
        *STREAM,
        F.col("time").alias("trade_time"),
        F.col("bid_size").alias("trade_bid_size"),
        F.col("bid_price").alias("trade_bid_price"),
        F.col("exchange").alias("trade_exchange"),
        F.col("condition").alias("trade_condition"),
        *[F.col(f"q5.{f}").alias(f"q5_{f}") for f in REPORT_FIELDS],
        F.col("nbb").alias("q5_nbb"), F.col("nbo").alias("q5_nbo"),
        F.col("nbb_ex").alias("q5_nbb_ex"), F.col("nbo_ex").alias("q5_nbo_ex"),
        *[F.col(f"before_q5.{f}").alias(f"before_q5_{f}") for f in REPORT_FIELDS],
        *context_cols,
    )


# Reference SQL (DuckDB) over ``option_ticks``: the backward walk written out as a correlated
# maximum over the exchange stream's quotes.
_SCOPE_CTE_SQL = PREPARED_CTE_SQL + f""",
scope AS (
  SELECT *, sum(CASE WHEN type = 'F@' THEN 1 ELSE 0 END) OVER (
              PARTITION BY date, product, exchange ORDER BY {STREAM_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS xqn
  FROM prep
  WHERE (type = 'F@' OR (type = 'FT' AND condition IN ('I', 'S', 'a', 'j'))) AND exchange IS NOT NULL),
eq AS (SELECT * FROM scope WHERE type = 'F@'),
et AS (SELECT *, xqn - CASE WHEN exchange IN ({", ".join(f"'{e}'" for e in SECOND_QUOTE_EXCHANGES)}) THEN 2 ELSE 1 END + 1 AS q1x
       FROM scope WHERE type = 'FT'),
q1 AS (
  SELECT et.date, et.product, et.seq AS trade_seq, et.exchange, et.bid_price AS price, et.bid_size AS size,
         q.xqn AS q1_xqn, q.seq AS q1_seq, q.bid_price AS q1b, q.ask_price AS q1a, q.condition AS q1c
  FROM et LEFT JOIN eq q
    ON q.date = et.date AND q.product = et.product AND q.exchange = et.exchange AND q.xqn = et.q1x),
sided AS (
  SELECT *, CASE WHEN q1_seq IS NULL THEN NULL WHEN price = q1b THEN 'bid' WHEN price = q1a THEN 'ask' END AS side
  FROM q1),
walk AS (
  SELECT s.*, (SELECT max(j.xqn) FROM eq j
               WHERE j.date = s.date AND j.product = s.product AND j.exchange = s.exchange AND j.xqn <= s.q1_xqn
                 AND ((CASE WHEN s.q1c = 'A' THEN j.condition IS DISTINCT FROM 'A'
                            ELSE NOT (j.condition IS NOT DISTINCT FROM 'C' OR j.condition IS NOT DISTINCT FROM s.q1c)
                       END)
                      OR (s.side = 'bid' AND j.bid_price <> s.q1b) OR (s.side = 'ask' AND j.ask_price <> s.q1a))
              ) AS brk
  FROM sided s),
q5 AS (
  SELECT w.date, w.product, w.trade_seq, w.side, b.seq AS before_q5_seq, a.seq AS q5_seq
  FROM walk w
  LEFT JOIN eq b ON w.side IS NOT NULL AND b.date = w.date AND b.product = w.product
                    AND b.exchange = w.exchange AND b.xqn = w.brk
  LEFT JOIN eq a ON w.side IS NOT NULL AND a.date = w.date AND a.product = w.product
                    AND a.exchange = w.exchange AND a.xqn = w.brk + 1)
"""
EQUITY_SCOPE_SQL = _SCOPE_CTE_SQL + "SELECT " + ", ".join(PREPARED_COLUMNS) + ", xqn FROM scope"
EQUITY_Q1_SQL = _SCOPE_CTE_SQL + "SELECT date, product, trade_seq, exchange, q1_seq FROM q1"
EQUITY_Q5_SQL = _SCOPE_CTE_SQL + "SELECT * FROM q5"
EQUITY_Q5_NBBO_SQL = f"""
WITH nb AS ({NBBO_SQL}),
steps AS (SELECT *, row_number() OVER (PARTITION BY date, product ORDER BY seq) AS step FROM nb),
q5 AS ({EQUITY_Q5_SQL})
SELECT q5.date, q5.product, q5.trade_seq, q5.q5_seq, b.nbb, b.nbo, b.nbb_ex, b.nbo_ex
FROM q5 LEFT JOIN steps a ON a.date = q5.date AND a.product = q5.product AND a.seq = q5.q5_seq
LEFT JOIN steps b ON b.date = q5.date AND b.product = q5.product AND b.step = a.step - 2
WHERE q5.q5_seq IS NOT NULL"""
EQUITY_CONTEXT_SQL = _SCOPE_CTE_SQL + f"""
SELECT q1.date, q1.product, q1.trade_seq, CAST(o.offset AS INTEGER) AS "offset", q.seq, q.time, q.bid_size,
       q.bid_price, q.ask_size, q.ask_price, q.condition
FROM q1 CROSS JOIN (SELECT unnest([{", ".join(str(o) for o in CONTEXT_OFFSETS)}]) AS offset) o
JOIN eq q ON q.date = q1.date AND q.product = q1.product AND q.exchange = q1.exchange AND q.xqn = q1.q1_xqn + o.offset
WHERE q1.q1_seq IS NOT NULL"""
TRADE_FILL_CHECK_SQL = _SCOPE_CTE_SQL + f""",
nb AS (
  SELECT *, lag({{'t': type, 'bs': bid_size, 'bp': bid_price, 'as': ask_size, 'ap': ask_price}})
              OVER (PARTITION BY date, product, exchange ORDER BY {STREAM_ORDER_SQL}) AS pv,
            lead({{'t': type, 'bs': bid_size, 'bp': bid_price, 'as': ask_size, 'ap': ask_price}})
              OVER (PARTITION BY date, product, exchange ORDER BY {STREAM_ORDER_SQL}) AS nx
  FROM scope)
SELECT date, product, seq AS trade_seq,
       CASE WHEN pv IS NULL OR nx IS NULL OR pv.t = 'FT' OR nx.t = 'FT' THEN false
            ELSE coalesce((bid_price = pv.bp AND bid_price = nx.bp AND nx.bs + bid_size = pv.bs)
                       OR (bid_price = pv.ap AND bid_price = nx.ap AND nx."as" + bid_size = pv."as")
                       OR (bid_price <> nx.bp AND bid_size = pv.bs AND bid_price = pv.bp)
                       OR (bid_price <> nx.ap AND bid_size = pv."as" AND bid_price = pv.ap), false) END AS filled
FROM nb WHERE type = 'FT'"""
EQUITY_FILL_RATE_SQL = f"""
SELECT date, product, count(*) AS trades, avg(CAST(filled AS DOUBLE)) AS fill_rate
FROM ({TRADE_FILL_CHECK_SQL}) GROUP BY date, product"""
def _quote_cols(alias: str, prefix: str) -> str:
    return ", ".join(f'{alias}.{f} AS "{prefix}_{f}"' for f in REPORT_FIELDS)


def _quote_at(alias: str, position: str, guard: str = "TRUE") -> str:
    return (f"LEFT JOIN eq {alias} ON {guard} AND {alias}.date = w.date AND {alias}.product = w.product "
            f"AND {alias}.exchange = w.exchange AND {alias}.xqn = {position}")


# The whole report in one statement: every eligible trade, its q1 and walk as above, q5 and
# before_q5 by position, the best prices two steps before q5, and one join per context offset.
EQUITY_REPORT_SQL = _SCOPE_CTE_SQL + f""",
nb AS ({NBBO_SQL}),
steps AS (SELECT *, row_number() OVER (PARTITION BY date, product ORDER BY seq) AS step FROM nb),
rq AS (
  SELECT et.*, q.xqn AS q1_xqn, q.seq AS q1_seq, q.bid_price AS q1b, q.ask_price AS q1a, q.condition AS q1c
  FROM et LEFT JOIN eq q
    ON q.date = et.date AND q.product = et.product AND q.exchange = et.exchange AND q.xqn = et.q1x),
rs AS (
  SELECT *, CASE WHEN q1_seq IS NULL THEN NULL WHEN bid_price = q1b THEN 'bid' WHEN bid_price = q1a THEN 'ask' END
            AS side
  FROM rq),
w AS (
  SELECT s.*, (SELECT max(j.xqn) FROM eq j
               WHERE j.date = s.date AND j.product = s.product AND j.exchange = s.exchange AND j.xqn <= s.q1_xqn
                 AND ((CASE WHEN s.q1c = 'A' THEN j.condition IS DISTINCT FROM 'A'
                            ELSE NOT (j.condition IS NOT DISTINCT FROM 'C' OR j.condition IS NOT DISTINCT FROM s.q1c)
                       END)
                      OR (s.side = 'bid' AND j.bid_price <> s.q1b) OR (s.side = 'ask' AND j.ask_price <> s.q1a))
              ) AS brk
  FROM rs s)
SELECT w.date, w.product, w.time AS trade_time, w.bid_size AS trade_bid_size, w.bid_price AS trade_bid_price,
       w.exchange AS trade_exchange, w.condition AS trade_condition,
       {_quote_cols("a", "q5")},
       nbs.nbb AS q5_nbb, nbs.nbo AS q5_nbo, nbs.nbb_ex AS q5_nbb_ex, nbs.nbo_ex AS q5_nbo_ex,
       {_quote_cols("b", "before_q5")},
       {", ".join(_quote_cols(f"c{i}", f"q_t{o:+d}") for i, o in enumerate(CONTEXT_OFFSETS))}
FROM w
{_quote_at("b", "w.brk", "w.side IS NOT NULL")}
{_quote_at("a", "w.brk + 1", "w.side IS NOT NULL")}
LEFT JOIN steps sa ON sa.date = w.date AND sa.product = w.product AND sa.seq = a.seq
LEFT JOIN steps nbs ON nbs.date = w.date AND nbs.product = w.product AND nbs.step = sa.step - 2
{chr(10).join(_quote_at(f"c{i}", f"w.q1_xqn + ({o})", "w.q1_seq IS NOT NULL") for i, o in enumerate(CONTEXT_OFFSETS))}
"""
