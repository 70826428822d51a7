"""National best bid and offer with the exchanges that set it.

The state after each quote step of a stream is every exchange's latest quote
so far. Best prices need only its best ends, so each chunk of a stream is read
once in order, with the latest quote of each exchange at hand: one row in, one
row out, for any number of exchanges. A stream of ordinary length is one chunk,
so its quotes are shuffled once and nothing else is. Where a stream is cut, what
a chunk starts from, the latest quotes of the chunks before it, comes from a
small table with a row for each chunk and exchange. The exchanges are read from
the data of each stream, never fixed in the plan.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators.prep import PREPARED_CTE_SQL, STREAM, STREAM_ORDER, STREAM_ORDER_SQL, quotes
from ticksmith.operators.sequence import CHUNK, WHOLE, add_chunks, by_length, lookup, materialize, running, starts_anew, whole_streams

INF = float("inf")
PRICE_FIELDS = ["bid_size", "bid_price", "ask_size", "ask_price"]


def _quoting(prepared: DataFrame) -> DataFrame:
    return quotes(prepared).filter(F.col("exchange").isNotNull())


def quote_pivot(prepared: DataFrame) -> DataFrame:
    """One entry per (date, product, seq, exchange): the last such quote's sizes and prices.

    A zero ask price means no offer and becomes +Infinity.
    """
    q = _quoting(prepared)
    last = F.max_by(F.struct(*PRICE_FIELDS), F.struct(*[F.col(c) for c in STREAM_ORDER]))
    pivot = q.groupBy(*STREAM, "seq", "exchange").agg(last.alias("q"))
    ask = F.when(F.col("q.ask_price") == 0, F.lit(INF)).otherwise(F.col("q.ask_price"))
    return pivot.select(
        *STREAM, "seq", "exchange",
        F.col("q.bid_size").alias("bid_size"),
        F.col("q.bid_price").alias("bid_price"),
        F.col("q.ask_size").alias("ask_size"),
        ask.alias("ask_price"),
    )


def exchange_names(prepared: DataFrame) -> DataFrame:
    """The ``names`` of the exchanges quoting each stream, sorted by code point."""
    return _quoting(prepared).groupBy(*STREAM).agg(F.array_sort(F.collect_set("exchange")).alias("names"))


def nbbo_exchanges(prepared: DataFrame) -> DataFrame:
    """The exchanges quoting each stream, sorted by code point and joined; fixes the flag order."""
    return exchange_names(prepared).select(*STREAM, F.array_join("names", "").alias("exchanges"), F.size("names").alias("n"))


#: Place of the rows that say what a chunk starts from, before every quote.
START = -1
#: Quotes of a chunk when every exchange's latest quote is told at every step, so many times as much.
CARRY_ROWS = 20_000


def _carried(chunk: pa.Table) -> pa.Table:
    """Every exchange's latest quote at every step of a chunk, from its quotes and starting rows."""
    seq = chunk["seq"].to_numpy()
    steps, step = np.unique(seq, return_inverse=True)
    names = chunk["exchange"].combine_chunks().dictionary_encode()
    code = names.indices.to_numpy()
    order = np.argsort(seq, kind="stable")
    # Places in the ordered rows grow with the steps, so the latest quote is the greatest place so far.
    latest = np.full((len(steps), len(names.dictionary)), -1)
    latest[step[order], code[order]] = np.arange(len(order))
    latest = np.maximum.accumulate(latest, axis=0)[steps != START].ravel()
    steps = steps[steps != START]
    at = pa.array(order[latest], mask=latest < 0)
    field = {c: chunk[c].combine_chunks().take(at) for c in PRICE_FIELDS}
    exchanges = pa.array(np.tile(np.arange(len(names.dictionary)), len(steps)))
    return pa.table({
        **{c: pa.repeat(chunk[c][0], len(latest)) for c in STREAM},
        "seq": pa.array(np.repeat(steps, len(names.dictionary))), "exchange": names.dictionary.take(exchanges),
        "bid_size": field["bid_size"], "bid_price": field["bid_price"].fill_null(0.0),
        "ask_size": field["ask_size"], "ask_price": field["ask_price"].fill_null(INF),
    })


def exchange_quote_carry(prepared: DataFrame, pivot: DataFrame | None = None) -> DataFrame:
    """Each exchange's latest quote at every distinct quote seq of its stream.

    An exchange with no quote yet has bid 0, ask +Infinity and null sizes.
    Only the quotes are shuffled; what is told of the other exchanges at each
    step is laid out where a chunk lies.
    """
    pivot = materialize(quote_pivot(prepared) if pivot is None else pivot)
    quotes = add_chunks(pivot, STREAM, "seq", CARRY_ROWS, deal=False)
    last = quotes.where(F.col(CHUNK) != WHOLE).groupBy(*STREAM, CHUNK, "exchange").agg(F.max_by(F.struct(*PRICE_FIELDS), "seq").alias("last"))
    last = materialize(last)
    every = last.select(*STREAM, CHUNK).distinct().join(last.select(*STREAM, "exchange").distinct(), STREAM)
    before = Window.partitionBy(*STREAM, "exchange").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    known = every.join(last, [*STREAM, CHUNK, "exchange"], "left").withColumn("known", F.last("last", ignorenulls=True).over(before))
    starts = known.select(*STREAM, CHUNK, F.lit(START).cast("long").alias("seq"), "exchange", *[F.col(f"known.{c}").alias(c) for c in PRICE_FIELDS])
    rows = quotes.unionByName(starts)
    return rows.groupBy(*STREAM, CHUNK).applyInArrow(_carried, pivot.schema)


def _starts(quotes: DataFrame) -> DataFrame:
    """A row for each chunk and exchange of its stream: the exchange's latest quote before the chunk.

    ``after`` is where the next chunk starts and ``base`` counts the steps before this one.
    """
    last = quotes.groupBy(*STREAM, CHUNK, "exchange").agg(F.max_by(F.struct("bid_price", "ask_price"), "seq").alias("last"))
    chunks = quotes.groupBy(*STREAM, CHUNK).agg(F.min("seq").alias("first"), F.count_distinct("seq").alias("steps"))
    in_stream = Window.partitionBy(*STREAM).orderBy(CHUNK)
    before = in_stream.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *STREAM, CHUNK, F.coalesce(F.lead("first").over(in_stream), F.lit(START)).alias("after"), F.coalesce(F.sum("steps").over(before), F.lit(0)).alias("base")
    )
    every = chunks.join(last.select(*STREAM, "exchange").distinct(), STREAM).join(last, [*STREAM, CHUNK, "exchange"], "left")
    by_exchange = Window.partitionBy(*STREAM, "exchange").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    known = every.withColumn("known", F.last("last", ignorenulls=True).over(by_exchange))
    return known.select(
        *STREAM, CHUNK, F.lit(START).cast("long").alias("seq"), "exchange",
        F.coalesce("known.bid_price", F.lit(0.0)).alias("bid_price"), F.coalesce("known.ask_price", F.lit(INF)).alias("ask_price"), "after", "base",
    )


def _latest(rank: np.ndarray, place: int) -> np.ndarray:
    """For each row the last row so far whose exchange has this place in its stream."""
    return np.maximum.accumulate(np.where(rank == place, np.arange(len(rank)), 0))


def _flagged(best: np.ndarray, prices: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A '1' for each exchange at the best price, '0' for the others, as text."""
    letters = np.where(known, np.where(prices == best, 49, 48), 0).astype(np.uint8)
    return np.ascontiguousarray(letters.T).view(f"S{len(letters)}").ravel().astype(str)


def _best_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best prices after each step, from quotes sorted by stream, chunk and place, each chunk after its starting rows."""
    held = None
    for batch in itertools.chain(batches, [None]):
        rows = held if batch is None else batch.to_pandas() if held is None else pd.concat([held, batch.to_pandas()], ignore_index=True)
        if rows is None or not len(rows):
            continue
        seq = rows["seq"].to_numpy()
        new = np.ones(len(rows), dtype=bool)
        new[1:] = False
        for key in (*STREAM, CHUNK):
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        start = seq == START
        code, names = pd.factorize(rows["exchange"])
        places = np.full((len(first), len(names)), -1)
        places[group[start], code[start]] = np.flatnonzero(start) - first[group[start]]
        rank, exchanges = places[group, code], np.bincount(group[start], minlength=len(first))
        step = np.flatnonzero(new | np.concatenate(([True], seq[1:] != seq[:-1])))
        last = np.append(step[1:], len(rows)) - 1
        after = np.append(np.where(group[step[1:]] == group[last[:-1]], seq[step[1:]], rows["after"].to_numpy()[first[group[last[:-1]]]]), rows["after"].to_numpy()[first[group[-1]]])
        number = rows["base"].to_numpy()[first[group[last]]] + np.arange(len(step)) - np.searchsorted(step, first)[group[last]]
        if batch is not None:  # the last step may go on in the next batch
            last, after, number, rest = last[:-1], after[:-1], number[:-1], step[-1]
        told = last[~start[last]]
        bids, asks, known = (np.empty((max(1, exchanges.max(initial=0)), len(told)), dtype=t) for t in (float, float, bool))
        bid, ask = rows["bid_price"].to_numpy(), rows["ask_price"].to_numpy()
        latest = [_latest(rank, k) for k in range(len(bids))]
        for k, at in enumerate(latest):
            known[k] = k < exchanges[group[told]]
            bids[k], asks[k] = np.where(known[k], bid[at[told]], -INF), np.where(known[k], ask[at[told]], INF)
        if len(told):
            nbb, nbo, shown = bids.max(axis=0), asks.min(axis=0), ~start[last]
            yield pa.record_batch([
                *[pa.array(rows[c].to_numpy()[told], pa.string()) for c in STREAM], pa.array(seq[told]), pa.array(after[shown], mask=after[shown] == START),
                pa.array(nbb), pa.array(nbo), pa.array(_flagged(nbb, bids, known)), pa.array(_flagged(nbo, asks, known)), pa.array(number[shown]),
            ], [*STREAM, "seq", "next_seq", "nbb", "nbo", "nbb_ex", "nbo_ex", "_step"])
        if batch is None:
            return
        held = rows.iloc[rest:]
        if not new[rest]:  # its chunk goes on from the state reached so far
            own = first[-1]
            state = rows.iloc[own : own + exchanges[-1]].copy()
            at = [x[rest - 1] for x in latest[: exchanges[-1]]]
            state["bid_price"], state["ask_price"] = bid[at], ask[at]
            state["base"] += len(step) - 1 - np.searchsorted(step, own) - 1
            held = pd.concat([state, held], ignore_index=True)


def _numbered(prepared: DataFrame) -> DataFrame:
    """The rows of :func:`nbbo` with ``_step``, their number in the stream."""
    quotes = quote_pivot(prepared).select(*STREAM, "seq", "exchange", "bid_price", "ask_price")
    quotes = materialize(add_chunks(quotes, STREAM, "seq", deal=False))
    nothing = F.lit(START).cast("long")
    rows = quotes.select(*STREAM, CHUNK, "seq", "exchange", "bid_price", "ask_price", nothing.alias("after"), nothing.alias("base"))
    rows = rows.unionByName(_starts(quotes)).repartition(*STREAM, CHUNK).sortWithinPartitions(*STREAM, CHUNK, "seq", "exchange")
    return rows.mapInArrow(_best_prices, "date string, product string, seq long, next_seq long, nbb double, nbo double, nbb_ex string, nbo_ex string, _step long")


@dataclass
class Steps:
    """The best prices after each step of some streams; ``last`` and ``first`` are its last quote and its place among the steps of its stream."""

    last: np.ndarray
    first: np.ndarray
    nbb: np.ndarray
    nbo: np.ndarray
    nbb_ex: np.ndarray
    nbo_ex: np.ndarray


def best_prices(stream: np.ndarray, seq: np.ndarray, exchange: pa.Array, bid: np.ndarray, ask: np.ndarray) -> Steps:
    """The best prices of whole streams, numbered 0, 1, ..., from quotes in order of stream and place."""
    names = exchange.dictionary_encode()
    by_name = np.argsort(np.argsort(names.dictionary.to_numpy(zero_copy_only=False).astype(object)))
    new = np.ones(len(seq), dtype=bool)
    new[1:] = (stream[1:] != stream[:-1]) | (seq[1:] != seq[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(seq)) - 1
    own, place = np.unique(stream * len(by_name) + by_name[names.indices.to_numpy()], return_inverse=True)
    of = own // len(by_name)
    rank = (np.arange(len(own)) - np.searchsorted(of, of))[place]
    exchanges, begin = np.bincount(of)[stream[last]], np.searchsorted(stream, stream[last])
    bids, asks, known = (np.empty((exchanges.max(), len(last)), dtype=t) for t in (float, float, bool))
    ask = np.where(ask == 0, INF, ask)
    for k in range(len(bids)):
        at = np.maximum.accumulate(np.where(rank == k, np.arange(len(rank)), -1))[last]
        known[k] = k < exchanges
        bids[k] = np.where(known[k], np.where(at >= begin, bid[at], 0), -INF)
        asks[k] = np.where(at >= begin, ask[at], INF)
    nbb, nbo = bids.max(axis=0), asks.min(axis=0)
    first = np.arange(len(last)) - np.searchsorted(stream[last], stream[last])
    return Steps(last, first, nbb, nbo, _flagged(nbb, bids, known), _flagged(nbo, asks, known))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`timed_steps`, from quotes sorted by stream and place."""
    for rows in whole_streams(batches, STREAM):
        stream, seq = np.cumsum(starts_anew(rows, STREAM)) - 1, rows["seq"].to_numpy()
        found = best_prices(stream, seq, rows["exchange"].combine_chunks(), rows["bid_price"].to_numpy(), rows["ask_price"].to_numpy())
        last = found.last
        time = np.maximum.reduceat(rows["time"].to_numpy(), np.append(0, last[:-1] + 1))
        ends = np.append(stream[last[1:]] != stream[last[:-1]], True)
        following = lambda x: pa.array(np.append(x[1:], 0), mask=ends)
        yield pa.record_batch([
            *[rows[c].combine_chunks().take(pa.array(last)) for c in STREAM], pa.array(seq[last]), following(seq[last]), *map(pa.array, (found.nbb, found.nbo)),
            *[pa.array(x, pa.string()) for x in (found.nbb_ex, found.nbo_ex)], pa.array(time), following(time),
        ], [*STREAM, "seq", "next_seq", "nbb", "nbo", "nbb_ex", "nbo_ex", "time", "until"])


def timed_steps(prepared: DataFrame) -> DataFrame:
    """The rows of :func:`nbbo` with ``time``, the latest of the step's quotes, and ``until``, that of the next step."""
    order = ["seq", "time", "symbol", "bid_size", "bid_price", "ask_size", "ask_price"]

    def whole(some: DataFrame) -> DataFrame:
        rows = some.dropna("any", subset=STREAM).repartition(*STREAM).sortWithinPartitions(*STREAM, *order)
        return rows.mapInArrow(_whole, "date string, product string, seq long, next_seq long, nbb double, nbo double, nbb_ex string, nbo_ex string, time long, until long")

    def cut(some: DataFrame) -> DataFrame:
        timed = some.groupBy(*STREAM, "seq").agg(F.max("time").alias("time"))
        until = timed.select(*STREAM, F.col("seq").alias("next_seq"), F.col("time").alias("until"))
        return _numbered(some).drop("_step").join(timed, [*STREAM, "seq"]).join(until, [*STREAM, "next_seq"], "left")

    return by_length(_quoting(prepared), STREAM, lambda some: whole(some.select(*STREAM, *order, "exchange")), cut)


def nbbo(prepared: DataFrame) -> DataFrame:
    """Best bid and offer after every quote step, with flags of the exchanges at the best prices.

    ``nbb_ex`` and ``nbo_ex`` hold one character per exchange of the stream
    in code-point order: '1' where that exchange's price equals the best.
    ``next_seq`` is the following step, under which the state takes effect.
    Repeated quotes change nothing. ``prepared`` is read twice.
    """
    return timed_steps(prepared).select(*STREAM, "seq", "next_seq", "nbb", "nbo", "nbb_ex", "nbo_ex")


def nbbo_before(prepared: DataFrame, targets: DataFrame, seq_col: str, steps: int = 2) -> DataFrame:
    """Attach to each target row the best-price state ``steps`` quote steps before ``seq_col``.

    ``targets`` carries the stream keys and ``seq_col``; the result adds
    ``nbb, nbo, nbb_ex, nbo_ex`` (null when fewer steps precede it).
    """
    numbered = materialize(_numbered(prepared))
    at = lookup(targets, numbered, [F.col(c) for c in STREAM] + [F.col(seq_col)],
                [*STREAM, "seq"], ["_step"], "t")
    return lookup(
        at, numbered,
        [F.col(c) for c in STREAM] + [F.col("t_step") - steps],
        [*STREAM, "_step"], ["nbb", "nbo", "nbb_ex", "nbo_ex"], "",
    ).drop("t_step")


# Reference SQL (DuckDB) over ``option_ticks``.
_PIVOT_CTE = PREPARED_CTE_SQL + f""",
q AS (SELECT *, row_number() OVER (PARTITION BY date, product, seq, exchange
                                   ORDER BY {STREAM_ORDER_SQL.replace("ASC NULLS FIRST", "DESC NULLS LAST")}) AS rn
      FROM prep WHERE type = 'F@' AND exchange IS NOT NULL),
pv AS (SELECT date, product, seq, exchange, bid_size, bid_price, ask_size,
                 CASE WHEN ask_price = 0 THEN 'Infinity'::DOUBLE ELSE ask_price END AS ask_price
          FROM q WHERE rn = 1)
"""
QUOTE_PIVOT_SQL = _PIVOT_CTE + "SELECT * FROM pv"
NBBO_EXCHANGES_SQL = PREPARED_CTE_SQL + """
SELECT date, product, string_agg(DISTINCT exchange, '' ORDER BY exchange) AS exchanges,
       CAST(count(DISTINCT exchange) AS INTEGER) AS n
FROM prep WHERE type = 'F@' AND exchange IS NOT NULL GROUP BY date, product"""
_CARRY_CTE = _PIVOT_CTE + """,
steps AS (SELECT DISTINCT date, product, seq FROM pv),
exch AS (SELECT DISTINCT date, product, exchange FROM pv),
grid AS (SELECT s.date, s.product, s.seq, e.exchange FROM steps s JOIN exch e USING (date, product)),
carry AS (
  SELECT g.date, g.product, g.seq, g.exchange,
         last_value(CASE WHEN p.seq IS NOT NULL THEN {'bs': p.bid_size, 'bp': p.bid_price,
                                                       'as': p.ask_size, 'ap': p.ask_price} END IGNORE NULLS)
           OVER (PARTITION BY g.date, g.product, g.exchange ORDER BY g.seq ROWS UNBOUNDED PRECEDING) AS v
  FROM grid g LEFT JOIN pv p USING (date, product, seq, exchange)
),
carried AS (SELECT date, product, seq, exchange, v.bs AS bid_size, coalesce(v.bp, 0.0) AS bid_price,
                   v."as" AS ask_size, CASE WHEN v IS NULL THEN 'Infinity'::DOUBLE ELSE v.ap END AS ask_price
            FROM carry)
"""
EXCHANGE_QUOTE_CARRY_SQL = _CARRY_CTE + "SELECT * FROM carried"
NBBO_SQL = _CARRY_CTE + """,
best AS (SELECT *, max(bid_price) OVER (PARTITION BY date, product, seq) AS nbb,
                min(ask_price) OVER (PARTITION BY date, product, seq) AS nbo FROM carried),
state AS (SELECT date, product, seq, any_value(nbb) AS nbb, any_value(nbo) AS nbo,
                 string_agg(CASE WHEN bid_price = nbb THEN '1' ELSE '0' END, '' ORDER BY exchange) AS nbb_ex,
                 string_agg(CASE WHEN ask_price = nbo THEN '1' ELSE '0' END, '' ORDER BY exchange) AS nbo_ex
          FROM best GROUP BY date, product, seq)
SELECT date, product, seq, lead(seq) OVER (PARTITION BY date, product ORDER BY seq) AS next_seq,
       nbb, nbo, nbb_ex, nbo_ex
FROM state"""
