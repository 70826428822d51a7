"""Index trade report: match each I or S trade to the quote it most likely filled.

Quotes and I/S trades of a contract's day are read from the raw fields, in
sequence order, with quotes numbered 1, 2, ... (``qn``); a trade's ``p`` is
the number of the last quote before it. A trade fits quote ``i`` when quote
``i`` and the next quote show the trade taking the whole level or part of
it. The match is the latest fitting quote among the seven ending at ``p``.

Unmatched trades directly followed by a trade at the same price and ``p`` are
retried with the two sizes added: both sizes are tested in the same candidate
pass, and the pairing itself is a few running values over the trades of the
stream.

A stream of ordinary length is shuffled once and read in one ordered pass, in
which each trade sees the quotes around it. Only streams too long for one task
are cut: there, candidates are exploded (at most seven per trade) and
equi-joined with a per-quote table that already holds the next quote's fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.scalars import clock_text, is_digits, is_plain_number, trade_side
from ticksmith.operators.prep import QUOTE, STREAM, TRADE
from ticksmith.operators.sequence import Run, add_chunks, by_length, lookup, materialize, running, running_many, starts_anew, whole_streams

# Trade conditions of the index report.
INDEX_CONDITIONS = ["I", "S"]
# How many quotes, ending at the one before the trade, may have been filled.
MATCH_SPAN = 7
# Labels of the context quotes and their offsets from the trade's preceding quote.
# The labels run opposite to the offsets, as the report has always named them.
CONTEXT_LABELS = [("t-3", 3), ("t-2", 2), ("t-1", 1), ("t0", 0), ("t+1", -1), ("t+2", -2)]
QUOTE_SLOTS = ["q1", "q2", "q3", "q4", "q5", "q6", "q_t-3", "q_t-2", "q_t-1", "q_t0", "q_t+1", "q_t+2"]
SLOT_FIELDS = ["bb", "bb_size", "bo", "bo_size", "quote_ts", "quote_condition"]
TRADE_COLUMNS = [
    "option", "indicator", "trade_time", "trade_size", "trade_price", "midpoint", "trade_code", "time_to_fill",
]
RAW = [f"c{i}" for i in range(1, 16)]
# Total order of a stream: sequence number, then time text, then the other fields.
INDEX_ORDER = ["seq", "c2", "c1", "c4", "c5", "c6", "c7", "c8", "c9", "c10", "c11", "c12", "c13", "c14",
               "c15", "underlying"]


def _in_scope(raw: DataFrame) -> DataFrame:
    """The quotes and I/S trades among raw rows."""
    numeric = is_plain_number("c7") & is_plain_number("c8") & is_plain_number("c11") & is_plain_number("c12")
    is_quote = (F.col("c1") == F.lit(QUOTE)) & numeric
    is_trade = (F.col("c1") == F.lit(TRADE)) & F.col("c13").isin(*INDEX_CONDITIONS)
    whole = is_digits("c2") & is_digits("c3") & F.col("c2").try_cast("long").isNotNull() & F.col("c3").try_cast("long").isNotNull()
    return raw.filter(whole & (is_quote | is_trade)).select("date", "product", "underlying", *RAW)


def _typed(scope: DataFrame) -> DataFrame:
    """Rows in scope with sequence number, time and type; their record type tells quotes from trades."""
    return scope.select(
        "*", F.col("c3").try_cast("long").alias("seq"), F.col("c2").try_cast("long").alias("time"), F.col("c1").alias("type"),
    )


def _scope_chunked(ticks: DataFrame) -> DataFrame:
    rows = add_chunks(materialize(_typed(_in_scope(ticks.distinct()))), STREAM, "seq")
    return materialize(running(rows, STREAM, INDEX_ORDER, (F.col("type") == F.lit(QUOTE)).cast("long"), "qn"))


def index_scope(ticks: DataFrame) -> DataFrame:
    """Quotes and I/S trades with quote numbers; trades carry size and price."""
    rows = _scope_chunked(ticks)
    trade = F.col("type") == F.lit(TRADE)
    return rows.select(
        *STREAM, "seq", "time", "type", "qn",
        F.when(trade, F.round(F.col("c8").try_cast("double")).try_cast("long")).alias("size"),
        F.when(trade, F.col("c9").try_cast("double")).alias("price"),
    )


def _quote_table(scope: DataFrame) -> DataFrame:
    """One row per quote with its fields, the next quote's fields and running marks."""
    q = scope.filter(F.col("type") == F.lit(QUOTE)).select(
        *STREAM, "_chunk", *INDEX_ORDER, "time", "qn",
        F.col("c8").try_cast("double").alias("bb"),
        F.round(F.col("c7").try_cast("double")).try_cast("int").alias("bb_size"),
        F.col("c12").try_cast("double").alias("bo"),
        F.round(F.col("c11").try_cast("double")).try_cast("int").alias("bo_size"),
    )
    is_a = F.col("c15") == F.lit("A")
    q = running_many(q, STREAM, INDEX_ORDER, [
        Run("_next", F.struct("bb", "bb_size", "bo", "bo_size"), how="last", inclusive=False, reverse=True),
        Run("_prev", F.struct("c8", "c9", "c12", "c13"), how="last", inclusive=False),
        Run("q2_qn", F.when(is_a, F.col("qn")), how="last"),
        Run("q4_qn", F.when(is_a, F.col("qn")), how="last", inclusive=False, reverse=True),
    ])
    first = F.col("_prev").isNull()
    s_change = first | ~(F.col("_prev.c8").eqNullSafe(F.col("c8")) & F.col("_prev.c9").eqNullSafe(F.col("c9")))
    b_change = first | ~(F.col("_prev.c12").eqNullSafe(F.col("c12")) & F.col("_prev.c13").eqNullSafe(F.col("c13")))
    q = running_many(q, STREAM, INDEX_ORDER, [
        Run("start_s", F.when(s_change, F.col("qn")), how="last"),
        Run("start_b", F.when(b_change, F.col("qn")), how="last"),
    ])
    return materialize(q.select(
        *STREAM, "qn", "seq", "time", "bb", "bb_size", "bo", "bo_size",
        F.col("c15").alias("quote_condition"),
        F.col("_next").isNull().alias("is_last"),
        F.col("_next.bb").alias("n_bb"), F.col("_next.bb_size").alias("n_bb_size"),
        F.col("_next.bo").alias("n_bo"), F.col("_next.bo_size").alias("n_bo_size"),
        "start_s", "start_b", "q2_qn", "q4_qn",
    ))


def _fits(z: Column, x: Column, prefix: str = "") -> Column:
    """Whether a trade of size ``z`` at price ``x`` filled quote ``i`` (columns of the quote table)."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    whole = ((z == c("bb_size")) & (x == c("bb")) & (x != c("n_bb"))) | (
        (z == c("bo_size")) & (x == c("bo")) & (x != c("n_bo"))
    )
    part = ((z + c("n_bb_size") == c("bb_size")) & (x == c("bb")) & (x == c("n_bb"))) | (
        (z + c("n_bo_size") == c("bo_size")) & (x == c("bo")) & (x == c("n_bo"))
    )
    return ~c("is_last") & F.coalesce(whole | part, F.lit(False))


def _trades(scope: DataFrame) -> DataFrame:
    t = scope.filter(F.col("type") == F.lit(TRADE)).select(
        *STREAM, "_chunk", *INDEX_ORDER, "time", F.col("qn").alias("p"),
        F.round(F.col("c8").try_cast("double")).try_cast("long").alias("size"),
        F.col("c9").try_cast("double").alias("price"),
        F.col("c13").alias("trade_code"),
    )
    return running_many(t, STREAM, INDEX_ORDER, [
        Run("tn", F.lit(1)),
        Run("_nt", F.struct("p", "price", "size", "seq"), how="last", inclusive=False, reverse=True),
    ])


def _candidates(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    lo = F.greatest(F.col("p") - (MATCH_SPAN - 1), F.lit(1))
    c = trades.filter(F.col("p") >= 1).select(
        *STREAM, "tn", "seq", "p", "size", "price",
        F.when((F.col("_nt.p") == F.col("p")) & (F.col("_nt.price") == F.col("price")),
               F.col("size") + F.col("_nt.size")).alias("pair_size"),
        F.explode(F.sequence(lo, F.col("p"))).alias("cand"),
    )
    cols = ["bb", "bb_size", "bo", "bo_size", "n_bb", "n_bb_size", "n_bo", "n_bo_size", "is_last"]
    return lookup(c, quotes, [F.col("date"), F.col("product"), F.col("cand")], [*STREAM, "qn"], cols, "k_",
                  how="inner")


def _result(best: Column, p: Column) -> tuple[Column, Column]:
    q1 = F.coalesce(best, F.when(p >= 1, p))
    indicator = F.when(best.isNotNull(), F.lit(0)).otherwise(F.lit(1))
    return q1, indicator


def _matched(scope: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Trades with their lone match and their match as the head of a pair."""
    trades = _trades(scope)
    cands = _candidates(trades, _quote_table(scope) if quotes is None else quotes)
    best = cands.groupBy(*STREAM, "tn").agg(
        F.max(F.when(_fits(F.col("size"), F.col("price"), "k_"), F.col("cand"))).alias("_solo"),
        F.max(F.when(_fits(F.col("pair_size"), F.col("price"), "k_"), F.col("cand"))).alias("_pair"),
    )
    t = trades.join(best, [*STREAM, "tn"], "left")
    solo_q1, solo_ind = _result(F.col("_solo"), F.col("p"))
    pair_q1, pair_ind = _result(F.col("_pair"), F.col("p"))
    return t.withColumns({
        "solo_q1": solo_q1, "solo_ind": solo_ind, "pair_q1": pair_q1, "pair_ind": pair_ind,
    })


def _swept(scope: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    t = _matched(scope, quotes)
    prev = F.struct("solo_ind", "p", "price", "seq", "pair_q1", "pair_ind")
    t = running(t, STREAM, INDEX_ORDER, prev, "_pt", how="last", inclusive=False)
    link = F.coalesce(
        (F.col("_pt.solo_ind") == 1) & (F.col("_pt.p") == F.col("p")) & (F.col("_pt.price") == F.col("price")),
        F.lit(False),
    )
    t = t.withColumn("_link", link)
    t = running_many(t, STREAM, INDEX_ORDER, [
        Run("_chain_start", F.when(~F.col("_link"), F.col("tn")), how="last"),
        Run("_next_link", F.col("_link"), how="last", inclusive=False, reverse=True),
    ])
    pos = F.col("tn") - F.col("_chain_start")
    head = (pos % 2 == 0) & F.coalesce(F.col("_next_link"), F.lit(False))
    partner = pos % 2 == 1
    q1 = (F.when(head, F.col("pair_q1")).when(partner, F.col("_pt.pair_q1")).otherwise(F.col("solo_q1")))
    ind = (F.when(head, F.col("pair_ind")).when(partner, F.col("_pt.pair_ind")).otherwise(F.col("solo_ind")))
    paired = F.when(head, F.col("_nt.seq")).when(partner, F.col("_pt.seq"))
    return materialize(t.withColumns({"q1_qn": q1, "indicator": ind.cast("int"), "paired_seq": paired}))


def _with_levels(scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    quotes = _quote_table(scope)
    t = _swept(scope, quotes)
    t = lookup(t, quotes, [F.col("date"), F.col("product"), F.col("q1_qn")], [*STREAM, "qn"],
               ["bb", "bo", "time", "start_s", "start_b", "q2_qn", "q4_qn", "is_last"], "q1_")
    mid = (F.col("q1_bb") + F.col("q1_bo")) / 2
    usable = F.col("q1_qn").isNotNull() & (F.col("q1_qn") > 1)
    t = t.withColumn("midpoint", mid).withColumn("side", F.when(usable, trade_side(F.col("price"), mid)))
    q3 = F.when(usable, F.when(F.col("side") == "s", F.col("q1_start_s")).otherwise(F.col("q1_start_b")))
    t = t.withColumn("q3_qn", q3)
    t = t.withColumn("q6_qn", F.when(F.col("q3_qn") > 1, F.col("q3_qn") - 1).when(F.col("q3_qn") == 1, F.lit(1)))
    t = t.withColumn("q5_qn", F.when(F.col("q1_qn").isNotNull() & ~F.col("q1_is_last"), F.col("q1_qn") + 1))
    t = t.withColumn("q2_qn", F.when(F.col("q1_qn").isNotNull(), F.col("q1_q2_qn")))
    t = t.withColumn("q4_qn", F.when(F.col("q1_qn").isNotNull(), F.col("q1_q4_qn")))
    t = lookup(t, quotes, [F.col("date"), F.col("product"), F.col("q3_qn")], [*STREAM, "qn"], ["time"], "q3_")
    return t, quotes


def _nth(column: str, k: int) -> Column:
    """The ``k``-th non-null value of ``column`` after a row of its stream, or before it if ``k`` is negative."""
    way = "lead" if k > 0 else "lag"
    return F.expr(f"{way}({column}, {abs(k)}) IGNORE NULLS OVER (PARTITION BY {', '.join(STREAM)} ORDER BY {_INDEX_ORDER_SQL})")


def _ordered(ticks: DataFrame) -> DataFrame:
    """Rows in scope without repeats and with quote numbers, each stream whole in one task."""
    in_order = Window.partitionBy(*STREAM).orderBy(*[F.col(c).asc_nulls_first() for c in INDEX_ORDER])
    rows = _typed(_in_scope(ticks).dropna("any", subset=STREAM).repartition(*STREAM))
    # The order takes in every field, so repeated rows lie side by side.
    fields = F.struct("underlying", *RAW)
    rows = rows.withColumn("_same", F.lag(fields).over(in_order).eqNullSafe(fields)).where("NOT _same").drop("_same")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("qn", F.sum((F.col("type") == F.lit(QUOTE)).cast("long")).over(so_far))


def _near(ticks: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Each trade with the quotes around it: ``k1`` is the last one before it, ``k2`` the one before that, ``n1`` the next one.

    Streams are read whole, each in one task. All steps read them in the same
    order, so they are shuffled and sorted once. A quote carries its next
    quote's fields, where its price levels began and the A quotes around it.
    """
    in_order = Window.partitionBy(*STREAM).orderBy(*[F.col(c).asc_nulls_first() for c in INDEX_ORDER])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda value: F.last(value, ignorenulls=True).over(so_far)
    rows = _ordered(ticks)
    is_quote, is_trade = F.col("type") == F.lit(QUOTE), F.col("type") == F.lit(TRADE)
    rows = rows.withColumn("_quote", F.when(is_quote, F.struct(
        F.col("c8").try_cast("double").alias("bb"), F.round(F.col("c7").try_cast("double")).try_cast("int").alias("bb_size"),
        F.col("c12").try_cast("double").alias("bo"), F.round(F.col("c11").try_cast("double")).try_cast("int").alias("bo_size"),
        "c8", "c9", "c12", "c13",
    )))
    rows = rows.withColumns({"_prev": _nth("_quote", -1), "_next": _nth("_quote", 1)})
    changed = lambda a, b: is_quote & ~(F.col("_prev").isNotNull() & F.col(f"_prev.{a}").eqNullSafe(F.col(a)) & F.col(f"_prev.{b}").eqNullSafe(F.col(b)))
    place = F.struct("qn", "time")
    rows = rows.withColumn("_a", F.when(is_quote & (F.col("c15") == F.lit("A")), F.col("qn")))
    size, price = F.round(F.col("c8").try_cast("double")).try_cast("long"), F.col("c9").try_cast("double")
    rows = rows.withColumn("_trade", F.when(is_trade, F.struct(F.col("qn").alias("p"), price.alias("price"), size.alias("size"), "seq")))
    rows = rows.withColumns({
        "start_s": latest(F.when(changed("c8", "c9"), place)), "start_b": latest(F.when(changed("c12", "c13"), place)),
        "q2_qn": latest(F.col("_a")), "q4_qn": _nth("_a", 1), "_nt": _nth("_trade", 1),
    })
    sides = ["bb", "bb_size", "bo", "bo_size"]
    rows = rows.withColumn("_quote", F.when(is_quote, F.struct(
        "qn", "time", *[F.col(f"_quote.{c}").alias(c) for c in sides], *[F.col(f"_next.{c}").alias(f"n_{c}") for c in sides],
        F.col("_next").isNull().alias("is_last"), F.col("c15").alias("quote_condition"), "start_s", "start_b", "q2_qn", "q4_qn",
    )))
    rows = rows.select(*STREAM, *INDEX_ORDER, "type", "_quote", "_trade", "_nt")
    around = {f"k{i}": _nth("_quote", -i) for i in range(1, before + 1)} | {f"n{i}": _nth("_quote", i) for i in range(1, after + 1)}
    return rows.withColumns(around).where(is_trade).select(
        *STREAM, *INDEX_ORDER, "_trade.p", "_trade.size", "_trade.price", F.col("c13").alias("trade_code"), "_nt", *around,
    )


#: What is known of a trade once it is matched.
FOUND = [
    *STREAM, "underlying", "seq", "c2", "p", "size", "price", "trade_code", "solo_q1", "solo_ind", "q1_qn", "indicator", "paired_seq",
    "midpoint", "side", "q1_time", "q2_qn", "q3_qn", "q3_time", "q4_qn", "q5_qn", "q6_qn",
]


def _found_whole(ticks: DataFrame) -> DataFrame:
    """Trades with their match, its price level and the quotes around it, for streams that are read whole."""
    t = _near(ticks, MATCH_SPAN)
    both = F.when((F.col("_nt.p") == F.col("p")) & (F.col("_nt.price") == F.col("price")), F.col("size") + F.col("_nt.size"))
    best = lambda z: F.coalesce(*[F.when(_fits(z, F.col("price"), f"k{i}."), F.col(f"k{i}")) for i in range(1, MATCH_SPAN + 1)])
    t = t.select(*STREAM, *INDEX_ORDER, "p", "size", "price", "trade_code", "_nt", "k1", best(F.col("size")).alias("_solo"), best(both).alias("_pair"))
    t = t.select(
        *STREAM, *INDEX_ORDER, "p", "size", "price", "trade_code", "_nt",
        F.coalesce("_solo", "k1").alias("_solo"), F.when(F.col("_solo").isNotNull(), 0).otherwise(1).alias("solo_ind"),
        F.coalesce("_pair", "k1").alias("_pair"), F.when(F.col("_pair").isNotNull(), 0).otherwise(1).alias("pair_ind"),
    )
    in_order = Window.partitionBy(*STREAM).orderBy(*[F.col(c).asc_nulls_first() for c in INDEX_ORDER])
    t = t.withColumns({
        "_pt": F.lag(F.struct("solo_ind", "p", "price", "seq", "_pair", "pair_ind")).over(in_order), "tn": F.row_number().over(in_order),
    })
    link = (F.col("_pt.solo_ind") == 1) & (F.col("_pt.p") == F.col("p")) & (F.col("_pt.price") == F.col("price"))
    t = t.withColumn("_link", F.coalesce(link, F.lit(False)))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumns({
        "_pos": F.col("tn") - F.last(F.when(~F.col("_link"), F.col("tn")), ignorenulls=True).over(so_far),
        "_next_link": F.coalesce(F.lead("_link").over(in_order), F.lit(False)),
    })
    head, partner = (F.col("_pos") % 2 == 0) & F.col("_next_link"), F.col("_pos") % 2 == 1
    pick = lambda own, other, alone: F.when(head, F.col(own)).when(partner, F.col(other)).otherwise(alone)
    t = t.withColumns({
        "q1": pick("_pair", "_pt._pair", F.col("_solo")), "indicator": pick("pair_ind", "_pt.pair_ind", F.col("solo_ind")),
        "paired_seq": pick("_nt.seq", "_pt.seq", F.lit(None)),
    })
    mid = (F.col("q1.bb") + F.col("q1.bo")) / 2
    t = t.withColumn("midpoint", mid).withColumn("side", F.when(F.col("q1.qn") > 1, trade_side(F.col("price"), mid)))
    level = F.when(F.col("q1.qn") > 1, F.when(F.col("side") == "s", F.col("q1.start_s")).otherwise(F.col("q1.start_b")))
    return t.withColumn("_level", level).withColumns({
        "solo_q1": F.col("_solo.qn"), "q1_qn": F.col("q1.qn"), "q1_time": F.col("q1.time"), "q2_qn": F.col("q1.q2_qn"), "q4_qn": F.col("q1.q4_qn"),
        "q3_qn": F.col("_level.qn"), "q3_time": F.col("_level.time"), "q6_qn": F.greatest(F.col("_level.qn") - 1, F.when(F.col("_level.qn") == 1, F.lit(1))),
        "q5_qn": F.when(~F.col("q1.is_last"), F.col("q1.qn") + 1),
    }).select(*FOUND)


def _found(ticks: DataFrame) -> DataFrame:
    """The ``FOUND`` columns of every trade."""
    return by_length(ticks, STREAM, _found_whole, lambda some: _with_levels(_scope_chunked(some))[0].select(*FOUND))


def fill_check(ticks: DataFrame) -> DataFrame:
    """Every trade against each of the seven quotes ending at ``p``: could it have filled it?"""
    columns = [*STREAM, F.col("seq").alias("trade_seq")]

    def whole(some: DataFrame) -> DataFrame:
        fits = [F.struct(F.col(f"k{i}.qn").alias("candidate_qn"), _fits(F.col("size"), F.col("price"), f"k{i}.").alias("fits")) for i in range(1, MATCH_SPAN + 1)]
        return _near(some, MATCH_SPAN).select(*columns, F.inline(F.array(*fits))).where("candidate_qn IS NOT NULL")

    def cut(some: DataFrame) -> DataFrame:
        scope = _scope_chunked(some)
        cands = _candidates(_trades(scope), _quote_table(scope))
        return cands.select(*columns, F.col("cand").alias("candidate_qn"), _fits(F.col("size"), F.col("price"), "k_").alias("fits"))

    return by_length(ticks, STREAM, whole, cut)


def index_match(ticks: DataFrame) -> DataFrame:
    """Each trade judged alone: latest fitting quote (indicator 0), else ``p`` (indicator 1)."""
    return _found(ticks).select(*STREAM, F.col("seq").alias("trade_seq"), F.col("solo_q1").alias("q1_qn"),
                                F.col("solo_ind").cast("int").alias("indicator"))


def index_sweep(ticks: DataFrame) -> DataFrame:
    """Matches after pairing unmatched trades with the next trade at the same price and ``p``."""
    return _found(ticks).select(*STREAM, F.col("seq").alias("trade_seq"), "q1_qn", "indicator", "paired_seq")


def index_level_start(ticks: DataFrame) -> DataFrame:
    """Start of the price level of each matched quote (q3) and the quote before it (q6)."""
    t = _found(ticks)
    return t.select(*STREAM, F.col("seq").alias("trade_seq"), "side", "q3_qn", "q6_qn")


def index_q2_q4_q5(ticks: DataFrame) -> DataFrame:
    """Around each matched quote: last A quote at or before, next A quote after, and the next quote."""
    t = _found(ticks)
    t = t.filter(F.col("q1_qn").isNotNull())
    return t.select(*STREAM, F.col("seq").alias("trade_seq"), "q2_qn", "q4_qn", "q5_qn")


def _summary_columns() -> list[Column]:
    fill = (F.col("q1_time") - F.col("q3_time")) / F.lit(1e6)
    return [
        F.col("product").alias("option"),
        F.col("indicator"),
        clock_text(F.col("c2")).alias("trade_time"),
        F.col("size").alias("trade_size"),
        F.col("price").alias("trade_price"),
        F.when(F.col("q1_qn").isNotNull() & F.col("q3_qn").isNotNull(), F.col("midpoint")).alias("midpoint"),
        F.col("trade_code"),
        F.when(F.col("q1_qn").isNotNull() & F.col("q3_qn").isNotNull(), fill).alias("time_to_fill"),
    ]


def index_trade_summary(ticks: DataFrame) -> DataFrame:
    """Per-trade fields of the index report."""
    t = _found(ticks)
    option, *rest = _summary_columns()
    return t.select("date", option, F.col("seq").alias("trade_seq"), *rest)


def _context_targets(trades: DataFrame) -> DataFrame:
    labels = F.array(*[F.struct(F.lit(lbl).alias("label"), F.lit(off).alias("off")) for lbl, off in CONTEXT_LABELS])
    t = trades.filter(F.col("p") >= 1).select(*STREAM, "tn", "seq", "p", F.explode(labels).alias("_l"))
    return t.select(*STREAM, "tn", "seq", F.col("_l.label").alias("label"),
                    (F.col("p") + F.col("_l.off")).alias("qn"))


def index_context(ticks: DataFrame) -> DataFrame:
    """Quotes at fixed offsets around each trade's preceding quote, under the flipped labels."""
    fields = ["bb", "bb_size", "bo", "bo_size", "time", "quote_condition"]
    names = [*fields[:4], "quote_ts", "quote_condition"]

    def whole(some: DataFrame) -> DataFrame:
        quote = lambda off: f"n{off}" if off > 0 else f"k{1 - off}"
        found = F.array(*[
            F.struct(F.lit(label).alias("label"), F.col(f"{quote(off)}.qn").alias("qn"), *[F.col(f"{quote(off)}.{c}").alias(n) for c, n in zip(fields, names)])
            for label, off in CONTEXT_LABELS
        ])
        offsets = [off for _, off in CONTEXT_LABELS]
        t = _near(some, 1 - min(offsets), max(offsets)).where("p >= 1")
        return t.select(*STREAM, F.col("seq").alias("trade_seq"), F.inline(found)).where("qn IS NOT NULL")

    def cut(some: DataFrame) -> DataFrame:
        scope = _scope_chunked(some)
        out = lookup(_context_targets(_trades(scope)), _quote_table(scope), [F.col("date"), F.col("product"), F.col("qn")], [*STREAM, "qn"], fields, "x_", how="inner")
        return out.select(*STREAM, F.col("seq").alias("trade_seq"), "label", "qn", *[F.col(f"x_{c}").alias(n) for c, n in zip(fields, names)])

    return by_length(ticks, STREAM, whole, cut)


#: What the report shows of a quote, as it is fetched.
FETCHED = ["bb", "bb_size", "bo", "bo_size", "time", "quote_condition"]


def _slots() -> dict[str, Column]:
    """The number of the quote that each slot of the report shows."""
    around = {f"q_{label}": F.when(F.col("p") >= 1, F.col("p") + off) for label, off in CONTEXT_LABELS}
    return {f"q{i}": F.col(f"q{i}_qn") for i in range(1, 7)} | around


def _shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each trade with the quotes in its slots, from whole streams with their trades first and then their quotes by number."""
    for rows in whole_streams(batches, STREAM):
        stream, is_trade = np.cumsum(starts_anew(rows, STREAM)) - 1, rows["qn"].to_numpy() == 0
        trades, quotes = rows["trade"].combine_chunks().filter(pa.array(is_trade)), rows["quote"].combine_chunks().filter(pa.array(~is_trade))
        first, end = (np.searchsorted(stream[~is_trade], stream[is_trade], side) for side in ("left", "right"))
        numbers = rows["slots"].combine_chunks().filter(pa.array(is_trade))
        found = []
        for slot in QUOTE_SLOTS:
            number = numbers.field(slot).fill_null(0).to_numpy()
            at = first + number - 1
            found.append(quotes.take(pa.array(at, mask=(number < 1) | (at >= end))))
        yield pa.RecordBatch.from_arrays([trades, *found], ["trade", *QUOTE_SLOTS])


def _report_whole(ticks: DataFrame) -> DataFrame:
    """Trades with the quotes they show, for streams that are read whole."""
    size = lambda c: F.round(F.col(c).try_cast("double")).try_cast("int")
    quote = [F.col("c8").try_cast("double"), size("c7"), F.col("c12").try_cast("double"), size("c11"), F.col("time"), F.col("c15")]
    quotes = _ordered(ticks).where(F.col("type") == F.lit(QUOTE)).select(*STREAM, "qn", F.struct(*[c.alias(n) for c, n in zip(quote, FETCHED)]).alias("quote"))
    slots = F.struct(*[c.cast("long").alias(slot) for slot, c in _slots().items()])
    trades = _found_whole(ticks).select(*STREAM, F.lit(0).cast("long").alias("qn"), F.struct(*FOUND).alias("trade"), slots.alias("slots"))
    rows = trades.unionByName(quotes, allowMissingColumns=True).repartition(*STREAM).sortWithinPartitions(*STREAM, "qn")
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    shown = rows.mapInArrow(_shown, ", ".join([f"trade {kind['trade']}", *(f"`{slot}` {kind['quote']}" for slot in QUOTE_SLOTS)]))
    return shown.select("trade.*", *[f"`{slot}`" for slot in QUOTE_SLOTS])


def _report_cut(ticks: DataFrame) -> DataFrame:
    """The rows of :func:`_report_whole` for streams that are cut."""
    t, quotes = _with_levels(_scope_chunked(ticks))
    slots = F.array(*[F.struct(F.lit(slot).alias("slot"), number.alias("qn")) for slot, number in _slots().items()])
    targets = t.select(*STREAM, "tn", F.explode(slots).alias("_s")).select(
        *STREAM, "tn", F.col("_s.slot").alias("slot"), F.col("_s.qn").alias("qn")
    )
    got = lookup(targets, quotes, [F.col("date"), F.col("product"), F.col("qn")], [*STREAM, "qn"], FETCHED, "x_", how="inner")
    wide = got.groupBy(*STREAM, "tn").pivot("slot", QUOTE_SLOTS).agg(F.first(F.struct(*[F.col(f"x_{c}").alias(c) for c in FETCHED])))
    return t.join(wide, [*STREAM, "tn"], "left").select(*FOUND, *[f"`{slot}`" for slot in QUOTE_SLOTS])


def index_report(ticks: DataFrame) -> DataFrame:
    """The index trade report: trade fields and twelve quotes of six fields per I or S trade."""
    out = by_length(ticks, STREAM, _report_whole, _report_cut)

    def shown(slot: str, field: str) -> Column:
        if field != "quote_ts":
            return F.col(f"`{slot}`.{field}")
        return clock_text(F.lpad(F.col(f"`{slot}`.time").cast("string"), 11, "0"))

    return out.select("date", *_summary_columns(), *[shown(s, f).alias(f"{s}_{f}") for s in QUOTE_SLOTS for f in SLOT_FIELDS])


def index_match_rate(ticks: DataFrame) -> DataFrame:
    """Share of I or S trades per contract and day that found no filled quote, and its complement."""
    t = _found(ticks)
    rate = t.groupBy(*STREAM).agg(F.count(F.lit(1)).alias("trades"), F.avg("indicator").alias("unmatched_rate"))
    return rate.withColumn("match_rate", F.lit(1.0) - F.col("unmatched_rate"))


def index_match_rate_by_underlying(ticks: DataFrame) -> DataFrame:
    """Share of I or S trades per underlying and day that found no filled quote, over all its contracts.

    Each trade counts once, so busy contracts weigh more than quiet ones;
    ``products`` is the number of contracts with such trades.
    """
    t = _found(ticks)
    rate = t.groupBy("date", "underlying").agg(
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("product").alias("products"),
        F.avg("indicator").alias("unmatched_rate"),
    )
    return rate.withColumn("match_rate", F.lit(1.0) - F.col("unmatched_rate"))


# Reference SQL (DuckDB) over ``option_ticks``: candidates by range join, level starts and A quotes
# by correlated aggregates, and the pairing of split trades as a recursive walk over each stream.
_NUM = "coalesce(regexp_full_match({}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)"
_INDEX_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in INDEX_ORDER)
_FITS = ("(NOT q.is_last AND coalesce((({z} = q.bb_size AND {x} = q.bb AND {x} <> q.nbb)"
         " OR ({z} = q.bo_size AND {x} = q.bo AND {x} <> q.nbo)"
         " OR ({z} + q.nbs = q.bb_size AND {x} = q.bb AND {x} = q.nbb)"
         " OR ({z} + q.nos = q.bo_size AND {x} = q.bo AND {x} = q.nbo)), false))")
_INDEX_CTE_SQL = f"""
WITH RECURSIVE raw AS (SELECT DISTINCT * FROM option_ticks),
s0 AS (
  SELECT *, CAST(c3 AS BIGINT) AS seq, CAST(c2 AS BIGINT) AS time,
         CASE WHEN c1 = 'F@' AND {_NUM.format("c7")} AND {_NUM.format("c8")} AND {_NUM.format("c11")}
                   AND {_NUM.format("c12")} THEN 'F@'
              WHEN c1 = 'FT' AND c13 IN ('I', 'S') THEN 'FT' END AS type
  FROM raw WHERE coalesce(regexp_full_match(c2, '[0-9]+') AND regexp_full_match(c3, '[0-9]+'), false)),
s AS (SELECT *, sum(CASE WHEN type = 'F@' THEN 1 ELSE 0 END) OVER (
                  PARTITION BY date, product ORDER BY {_INDEX_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS qn
      FROM s0 WHERE type IS NOT NULL),
iq AS (SELECT date, product, qn, seq, time, c2, CAST(c8 AS DOUBLE) AS bb,
              CAST(round(CAST(c7 AS DOUBLE)) AS INTEGER) AS bb_size, CAST(c12 AS DOUBLE) AS bo,
              CAST(round(CAST(c11 AS DOUBLE)) AS INTEGER) AS bo_size, c8, c9, c12, c13, c15
       FROM s WHERE type = 'F@'),
it AS (SELECT date, product, underlying, seq, time, c2, c13, qn AS p, CAST(round(TRY_CAST(c8 AS DOUBLE)) AS BIGINT) AS size,
              TRY_CAST(c9 AS DOUBLE) AS price,
              row_number() OVER (PARTITION BY date, product ORDER BY {_INDEX_ORDER_SQL}) AS tn
       FROM s WHERE type = 'FT'),
itn AS (SELECT a.*, b.size AS next_size, b.p AS next_p, b.price AS next_price, b.seq AS next_seq
        FROM it a LEFT JOIN it b ON b.date = a.date AND b.product = a.product AND b.tn = a.tn + 1),
q AS (SELECT a.*, b.bb AS nbb, b.bb_size AS nbs, b.bo AS nbo, b.bo_size AS nos, b.qn IS NULL AS is_last
      FROM iq a LEFT JOIN iq b ON b.date = a.date AND b.product = a.product AND b.qn = a.qn + 1),
fc AS (SELECT t.date, t.product, t.seq AS trade_seq, t.tn, q.qn AS candidate_qn,
              {_FITS.format(z="t.size", x="t.price")} AS fits,
              CASE WHEN t.next_p = t.p AND t.next_price = t.price
                   THEN {_FITS.format(z="(t.size + t.next_size)", x="t.price")} ELSE false END AS pair_fits
       FROM itn t JOIN q ON q.date = t.date AND q.product = t.product AND q.qn BETWEEN t.p - 6 AND t.p),
m AS (SELECT t.*, f.solo, f.pair,
             coalesce(f.solo, CASE WHEN t.p >= 1 THEN t.p END) AS solo_q1,
             CASE WHEN f.solo IS NULL THEN 1 ELSE 0 END AS solo_ind,
             coalesce(f.pair, CASE WHEN t.p >= 1 THEN t.p END) AS pair_q1,
             CASE WHEN f.pair IS NULL THEN 1 ELSE 0 END AS pair_ind
      FROM itn t LEFT JOIN (SELECT date, product, tn, max(CASE WHEN fits THEN candidate_qn END) AS solo,
                                   max(CASE WHEN pair_fits THEN candidate_qn END) AS pair
                            FROM fc GROUP BY date, product, tn) f USING (date, product, tn)),
walk AS (
  SELECT date, product, CAST(1 AS BIGINT) AS tn FROM (SELECT DISTINCT date, product FROM it)
  UNION ALL
  SELECT w.date, w.product,
         w.tn + CASE WHEN x.solo_ind = 1 AND x.next_p = x.p AND x.next_price = x.price THEN 2 ELSE 1 END
  FROM walk w JOIN m x ON x.date = w.date AND x.product = w.product AND x.tn = w.tn),
heads AS (SELECT x.* FROM walk w JOIN m x USING (date, product, tn)
          WHERE x.solo_ind = 1 AND x.next_p = x.p AND x.next_price = x.price),
sweep AS (
  SELECT x.date, x.product, x.underlying, x.seq AS trade_seq, x.tn, x.p, x.size, x.price, x.c2, x.c13, x.time,
         CASE WHEN h.tn IS NOT NULL THEN h.pair_q1 WHEN g.tn IS NOT NULL THEN g.pair_q1 ELSE x.solo_q1 END AS q1_qn,
         CASE WHEN h.tn IS NOT NULL THEN h.pair_ind WHEN g.tn IS NOT NULL THEN g.pair_ind ELSE x.solo_ind END
           AS indicator,
         CASE WHEN h.tn IS NOT NULL THEN h.next_seq WHEN g.tn IS NOT NULL THEN g.seq END AS paired_seq
  FROM m x
  LEFT JOIN heads h ON h.date = x.date AND h.product = x.product AND h.tn = x.tn
  LEFT JOIN heads g ON g.date = x.date AND g.product = x.product AND g.tn = x.tn - 1),
lv AS (
  SELECT w.*, q1.bb AS q1_bb, q1.bo AS q1_bo, q1.time AS q1_time, (q1.bb + q1.bo) / 2 AS mid,
         CASE WHEN w.q1_qn > 1 THEN
           CASE WHEN w.price > (q1.bb + q1.bo) / 2 THEN 'b' WHEN w.price < (q1.bb + q1.bo) / 2 THEN 's'
                WHEN w.price = (q1.bb + q1.bo) / 2 THEN 'm' END END AS side,
         q1.c8 AS k8, q1.c9 AS k9, q1.c12 AS k12, q1.c13 AS k13
  FROM sweep w LEFT JOIN iq q1 ON q1.date = w.date AND q1.product = w.product AND q1.qn = w.q1_qn),
lv3 AS (
  SELECT lv.*, CASE WHEN q1_qn > 1 THEN coalesce((
           SELECT max(j.qn) FROM iq j WHERE j.date = lv.date AND j.product = lv.product AND j.qn <= lv.q1_qn
             AND CASE WHEN lv.side = 's' THEN (j.c8 IS DISTINCT FROM lv.k8 OR j.c9 IS DISTINCT FROM lv.k9)
                      ELSE (j.c12 IS DISTINCT FROM lv.k12 OR j.c13 IS DISTINCT FROM lv.k13) END), 0) + 1
         END AS q3_qn
  FROM lv),
levels AS (SELECT lv3.*, CASE WHEN q3_qn > 1 THEN q3_qn - 1 WHEN q3_qn = 1 THEN 1 END AS q6_qn,
                  (SELECT time FROM iq j WHERE j.date = lv3.date AND j.product = lv3.product AND j.qn = lv3.q3_qn)
                    AS q3_time
           FROM lv3)
"""
INDEX_SCOPE_SQL = _INDEX_CTE_SQL + """
SELECT date, product, seq, time, type, qn,
       CASE WHEN type = 'FT' THEN CAST(round(TRY_CAST(c8 AS DOUBLE)) AS BIGINT) END AS size,
       CASE WHEN type = 'FT' THEN TRY_CAST(c9 AS DOUBLE) END AS price
FROM s"""
FILL_CHECK_SQL = _INDEX_CTE_SQL + "SELECT date, product, trade_seq, candidate_qn, fits FROM fc"
INDEX_MATCH_SQL = _INDEX_CTE_SQL + """
SELECT date, product, seq AS trade_seq, solo_q1 AS q1_qn, CAST(solo_ind AS INTEGER) AS indicator FROM m"""
INDEX_SWEEP_SQL = _INDEX_CTE_SQL + """
SELECT date, product, trade_seq, q1_qn, CAST(indicator AS INTEGER) AS indicator, paired_seq FROM sweep"""
INDEX_LEVEL_START_SQL = _INDEX_CTE_SQL + "SELECT date, product, trade_seq, side, q3_qn, q6_qn FROM levels"
INDEX_Q2_Q4_Q5_SQL = _INDEX_CTE_SQL + """
SELECT w.date, w.product, w.trade_seq,
       (SELECT max(j.qn) FROM iq j WHERE j.date = w.date AND j.product = w.product AND j.qn <= w.q1_qn
          AND j.c15 = 'A') AS q2_qn,
       (SELECT min(j.qn) FROM iq j WHERE j.date = w.date AND j.product = w.product AND j.qn > w.q1_qn
          AND j.c15 = 'A') AS q4_qn,
       (SELECT j.qn FROM iq j WHERE j.date = w.date AND j.product = w.product AND j.qn = w.q1_qn + 1) AS q5_qn
FROM sweep w WHERE w.q1_qn IS NOT NULL"""
INDEX_CONTEXT_SQL = _INDEX_CTE_SQL + f"""
SELECT t.date, t.product, t.seq AS trade_seq, l.label, q.qn, q.bb, q.bb_size, q.bo, q.bo_size,
       q.time AS quote_ts, q.c15 AS quote_condition
FROM it t CROSS JOIN (SELECT * FROM (VALUES {", ".join(f"('{lbl}', {off})" for lbl, off in CONTEXT_LABELS)})
                      AS v(label, off)) l
JOIN iq q ON q.date = t.date AND q.product = t.product AND q.qn = t.p + l.off
WHERE t.p >= 1"""
INDEX_TRADE_SUMMARY_SQL = _INDEX_CTE_SQL + """
SELECT date, product AS option, trade_seq, CAST(indicator AS INTEGER) AS indicator,
       CASE WHEN regexp_full_match(c2, '[0-9]{5,}') THEN
         printf('%02d:%02d:%02d', (CAST(c2[1:5] AS BIGINT) // 3600) % 24, (CAST(c2[1:5] AS BIGINT) // 60) % 60,
                CAST(c2[1:5] AS BIGINT) % 60) || '.' || c2[6:] END AS trade_time,
       size AS trade_size, price AS trade_price,
       CASE WHEN q1_qn IS NOT NULL AND q3_qn IS NOT NULL THEN mid END AS midpoint, c13 AS trade_code,
       CASE WHEN q1_qn IS NOT NULL AND q3_qn IS NOT NULL THEN (q1_time - q3_time) / 1e6 END AS time_to_fill
FROM levels"""
INDEX_MATCH_RATE_BY_UNDERLYING_SQL = _INDEX_CTE_SQL + """
SELECT date, underlying, count(*) AS trades, count(DISTINCT product) AS products,
       avg(indicator) AS unmatched_rate, 1 - avg(indicator) AS match_rate
FROM sweep GROUP BY date, underlying"""
INDEX_MATCH_RATE_SQL = _INDEX_CTE_SQL + """
SELECT date, product, count(*) AS trades, avg(indicator) AS unmatched_rate, 1 - avg(indicator) AS match_rate
FROM sweep GROUP BY date, product"""


def _clock_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{5,}}') THEN "
            f"printf('%02d:%02d:%02d', (CAST({text}[1:5] AS BIGINT) // 3600) % 24, "
            f"(CAST({text}[1:5] AS BIGINT) // 60) % 60, CAST({text}[1:5] AS BIGINT) % 60) || '.' || {text}[6:] END")


def _slot_sql(alias: str, slot: str) -> str:
    ts = _clock_sql(f"lpad(CAST({alias}.time AS VARCHAR), 11, '0')")
    return (f'{alias}.bb AS "{slot}_bb", {alias}.bb_size AS "{slot}_bb_size", {alias}.bo AS "{slot}_bo", '
            f'{alias}.bo_size AS "{slot}_bo_size", {ts} AS "{slot}_quote_ts", '
            f'{alias}.c15 AS "{slot}_quote_condition"')


# Quote number of each report slot, as columns of ``rep``: q1 to q6, then the context offsets from p.
_SLOT_QN_SQL = {
    "q1": "r.q1_qn", "q2": "r.q2_qn", "q3": "r.q3_qn", "q4": "r.q4_qn", "q5": "r.q5_qn", "q6": "r.q6_qn",
    **{f"q_{lbl}": f"CASE WHEN r.p >= 1 THEN r.p + ({off}) END" for lbl, off in CONTEXT_LABELS},
}
# The whole report in one statement: per-trade fields from the level table, q2, q4 and q5 by correlated
# aggregates, and one join to the quotes per slot.
INDEX_REPORT_SQL = _INDEX_CTE_SQL + f""",
rep AS (
  SELECT l.*,
         (SELECT max(j.qn) FROM iq j WHERE j.date = l.date AND j.product = l.product AND j.qn <= l.q1_qn
            AND j.c15 = 'A') AS q2_qn,
         (SELECT min(j.qn) FROM iq j WHERE j.date = l.date AND j.product = l.product AND j.qn > l.q1_qn
            AND j.c15 = 'A') AS q4_qn,
         (SELECT j.qn FROM iq j WHERE j.date = l.date AND j.product = l.product AND j.qn = l.q1_qn + 1) AS q5_qn
  FROM levels l)
SELECT r.date, r.product AS option, CAST(r.indicator AS INTEGER) AS indicator, {_clock_sql("r.c2")} AS trade_time,
       r.size AS trade_size, r.price AS trade_price,
       CASE WHEN r.q1_qn IS NOT NULL AND r.q3_qn IS NOT NULL THEN r.mid END AS midpoint, r.c13 AS trade_code,
       CASE WHEN r.q1_qn IS NOT NULL AND r.q3_qn IS NOT NULL THEN (r.q1_time - r.q3_time) / 1e6 END AS time_to_fill,
       {", ".join(_slot_sql(f"s{i}", slot) for i, slot in enumerate(QUOTE_SLOTS))}
FROM rep r
{chr(10).join(f"LEFT JOIN iq s{i} ON s{i}.date = r.date AND s{i}.product = r.product AND s{i}.qn = {_SLOT_QN_SQL[slot]}"
              for i, slot in enumerate(QUOTE_SLOTS))}
"""
