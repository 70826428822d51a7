"""Ordered streams that stay balanced when one stream is huge.

A stream is the set of rows sharing the ``part`` keys (a contract's day, or
one exchange of it), read in a total ``order``. A Spark window partitioned by
the stream keys alone puts a whole stream into one task, so a single contract
holding a large share of all ticks would become one task that sorts and scans
it all. Instead every stream is cut into chunks: contiguous ranges of a
numeric bucket column that leads the order (the sequence number or the
time), sized from per-stream statistics so that a chunk holds about
``rows_per_chunk`` rows. Windows then run per ``(part, chunk)``; running
values cross chunk edges through a small table with one row per chunk; and
neighbours at a fixed distance are fetched by an equi-join on the dense
position, whose keys spread evenly however skewed the streams are.

Only streams of more than ``rows_per_chunk`` rows are cut; any other stream is
one chunk, numbered ``WHOLE``. So the tables of cut streams and of per-chunk
summaries stay small whatever the number of streams: they have at most a few
rows for each ``rows_per_chunk`` rows of input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
#: The chunk of a stream that isn't cut.
WHOLE = -1
ROWS_PER_CHUNK_CONF = "spark.ticksmith.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 1_000_000


def _rows_per_chunk(df: DataFrame, rows_per_chunk: int | None) -> int:
    if rows_per_chunk:
        return int(rows_per_chunk)
    value = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_CHUNK


def join_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named key columns, keeping one copy of each key.

    With ``null_safe`` a null key matches a null key, for streams where a
    null value forms a group of its own.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def long_streams(df: DataFrame, part: Sequence[str], rows_per_chunk: int | None = None) -> DataFrame:
    """The ``part`` keys of the streams that :func:`add_chunks` would cut; few, whatever the number of streams."""
    rows = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(rows.where(F.col("_n") > _rows_per_chunk(df, rows_per_chunk)).select(*part))


def by_length(
    rows: DataFrame, part: Sequence[str], whole: Callable[[DataFrame], DataFrame], cut: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``whole`` of the streams that one task can read, with ``cut`` of those that are too long for it.

    ``rows`` are read once to count them and once for the result, so they
    should be stored or cheap to make.
    """
    long = long_streams(rows, part)
    if long.isEmpty():
        return whole(rows)
    long = F.broadcast(long)
    return whole(rows.join(long, list(part), "left_anti")).unionByName(cut(rows.join(long, list(part), "left_semi").select(rows.columns)))


def starts_anew(rows: pa.Table, part: Sequence[str]) -> np.ndarray:
    """Whether each row is the first of its stream, in rows where streams lie together."""
    new = np.ones(len(rows), dtype=bool)
    new[1:] = False
    for key in part:
        values = rows[key].combine_chunks()
        new[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return new


def whole_streams(batches: Iterator[pa.RecordBatch], part: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, in tables that hold whole streams only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # With the last row held, a batch tells whether that row's stream goes on in it.
        seam = pa.Table.from_batches([*(x.slice(x.num_rows - 1) for x in held[-1:]), batch])
        first = np.flatnonzero(starts_anew(seam, part))[-1] - len(held[-1:])
        if held and first >= 0:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        elif first > 0:
            yield pa.Table.from_batches([batch.slice(0, first)])
        held.append(batch.slice(max(first, 0)))
    if held:
        yield pa.Table.from_batches(held)


def add_chunks(
    df: DataFrame,
    part: Sequence[str],
    bucket: str,
    rows_per_chunk: int | None = None,
    null_safe: bool = False,
    deal: bool = True,
) -> DataFrame:
    """Add ``_chunk``: a range of ``bucket`` values within each stream.

    Chunks are contiguous in ``bucket``, so when ``bucket`` leads the order
    every chunk is a contiguous run of the stream. The width is set per
    stream from its row count and its bucket range; a stream that fits into
    one chunk is ``WHOLE``. Rows are dealt out by chunk, unless the caller
    does so (``deal=False``).
    """
    target = _rows_per_chunk(df, rows_per_chunk)
    stats = df.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(bucket).alias("_lo"),
        F.max(bucket).alias("_hi"),
    )
    pieces = F.ceil(F.col("_n") / F.lit(target))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / pieces))
    cut = stats.where(F.col("_n") > target).select(*part, "_lo", width.alias("_width"), F.lit(True).alias("_cut"))
    if not null_safe:
        df = df.dropna("any", subset=list(part))
    # Few streams are cut, so the rows needn't be shuffled to meet them.
    out = join_keys(df, F.broadcast(cut), part, how="left", null_safe=null_safe)
    chunk = F.floor((F.col(bucket) - F.col("_lo")) / F.col("_width")).cast("long")
    out = out.withColumn(CHUNK, F.when(F.col("_cut"), chunk).otherwise(F.lit(WHOLE).cast("long"))).drop("_lo", "_width", "_cut")
    # Dealt out by chunk on purpose: rows that lie together by stream would otherwise stay in one task for the window.
    return out.repartition(*part, CHUNK) if deal else out


def _order_exprs(order: Sequence[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]


@dataclass(frozen=True)
class Run:
    """One running value: ``out`` from ``value`` (see :func:`running`)."""

    out: str
    value: Column
    how: str = "sum"
    inclusive: bool = True
    reverse: bool = False


def running_many(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    runs: Sequence[Run],
    null_safe: bool = False,
) -> DataFrame:
    """Add several independent running values in one pass; ``df`` must carry ``_chunk``.

    All values share one window over ``(part, chunk)``, one table of
    per-chunk summaries and one join back, so a batch costs the same plan
    depth as a single value.
    """
    keys = [*part, CHUNK]
    order_key = F.struct(*[F.col(c) for c in order])
    locals_, summaries, carries, finals = [], [], [], []
    for i, r in enumerate(runs):
        end = Window.currentRow if r.inclusive else -1
        w = (
            Window.partitionBy(*keys)
            .orderBy(*_order_exprs(order, r.reverse))
            .rowsBetween(Window.unboundedPreceding, end)
        )
        before = (
            Window.partitionBy(*part)
            .orderBy(F.col(CHUNK).desc() if r.reverse else F.col(CHUNK).asc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        loc, summ, car = f"_loc{i}", f"_sum{i}", f"_car{i}"
        if r.how == "sum":
            locals_.append(F.coalesce(F.sum(r.value).over(w), F.lit(0)).alias(loc))
            summaries.append(F.coalesce(F.sum(r.value), F.lit(0)).alias(summ))
            carries.append(F.coalesce(F.sum(summ).over(before), F.lit(0)).alias(car))
            finals.append((r.out, F.col(loc) + F.coalesce(F.col(car), F.lit(0))))
        elif r.how == "last":
            pick = F.when(r.value.isNotNull(), order_key)
            summary = F.min_by(r.value, pick) if r.reverse else F.max_by(r.value, pick)
            locals_.append(F.last(r.value, ignorenulls=True).over(w).alias(loc))
            summaries.append(summary.alias(summ))
            carries.append(F.last(summ, ignorenulls=True).over(before).alias(car))
            finals.append((r.out, F.coalesce(F.col(loc), F.col(car))))
        else:
            raise ValueError(f"unknown running aggregate {r.how!r}")

    win = df.select("*", *locals_)
    # A whole stream starts from nothing, so only the others need what came before.
    chunks = df.where(~F.col(CHUNK).eqNullSafe(WHOLE)).groupBy(*keys).agg(*summaries)
    chunks = chunks.select(*keys, *carries)
    joined = join_keys(win, chunks, keys, how="left", null_safe=null_safe)
    temp = [f"_loc{i}" for i in range(len(runs))] + [f"_car{i}" for i in range(len(runs))]
    return joined.withColumns(dict(finals)).drop(*temp)


def running(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    reverse: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Add a running value over each stream; ``df`` must carry ``_chunk``.

    ``how='sum'``: sum of ``value`` over the rows before (and with
    ``inclusive``, at) the row; nulls count as 0.
    ``how='last'``: the latest non-null ``value`` before (or at) the row.
    With ``reverse`` the stream is read backwards, so 'last' gives the next
    non-null value after (or at) the row and 'sum' a suffix sum.
    """
    return running_many(df, part, order, [Run(out, value, how, inclusive, reverse)], null_safe=null_safe)


def nth(column: str, k: int, part: Sequence[str], order: Sequence[str]) -> Column:
    """The ``k``-th non-null value of ``column`` after a row of its stream, or before it if ``k`` is negative; for streams that aren't cut."""
    way, places = "lead" if k > 0 else "lag", ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return F.expr(f"{way}({column}, {abs(k)}) IGNORE NULLS OVER (PARTITION BY {', '.join(part)} ORDER BY {places})")


def positions(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    bucket: str,
    out: str = "pos",
    rows_per_chunk: int | None = None,
    null_safe: bool = False,
    keep_chunk: bool = False,
) -> DataFrame:
    """Number the rows of each stream 1, 2, ... in ``order`` (a total order).

    ``bucket`` must be the first column of ``order``.
    """
    chunked = add_chunks(df, part, bucket, rows_per_chunk, null_safe=null_safe)
    numbered = running(chunked, part, order, F.lit(1), out, null_safe=null_safe)
    return numbered if keep_chunk else numbered.drop(CHUNK)


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[Column],
    right_keys: Sequence[str],
    columns: Sequence[str],
    prefix: str,
    how: str = "left",
) -> DataFrame:
    """Attach ``columns`` of the ``right`` row whose keys equal ``left_keys``.

    ``right`` must be unique on ``right_keys`` (for example a stream and a
    position), so each left row gains at most one match; the attached
    columns are renamed with ``prefix``.
    """
    tmp = [f"_lk{i}" for i in range(len(right_keys))]
    r = right.select(
        *[F.col(k).alias(t) for k, t in zip(right_keys, tmp)],
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    left_tmp = [f"{t}_l" for t in tmp]
    l = left.withColumns(dict(zip(left_tmp, left_keys)))
    cond = [F.col(a) == F.col(b) for a, b in zip(left_tmp, tmp)]
    return l.join(r, cond, how).drop(*tmp, *left_tmp)


def as_of(
    left: DataFrame,
    right: DataFrame,
    part: Sequence[str],
    on: str,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Attach to each ``left`` row the ``columns`` of the latest ``right`` row of its stream before it.

    Both tables carry the ``part`` keys and the number ``on`` that orders
    them; the match is the row with the greatest ``on`` below that of the left
    row, null when there is none. ``right`` must be unique on ``part`` and
    ``on``. Both are read as one stream, cut into chunks, so neither a hot
    stream nor many rows between two matches end up in one task.
    """
    own = [c for c in left.columns if c not in (*part, on)]
    rows = left.select(*part, on, F.struct(*own).alias("_left"), F.lit(None).cast(right.select(F.struct(*columns)).schema[0].dataType).alias("_right"))
    found = right.select(*part, on, F.lit(None).cast(rows.schema["_left"].dataType).alias("_left"), F.struct(*columns).alias("_right"))
    both = add_chunks(rows.unionByName(found), part, on)
    # Of equal places the left row comes first, so it doesn't see a right row beside it.
    both = both.withColumn("_side", F.col("_right").isNotNull())
    both = running(both, part, [on, "_side"], F.col("_right"), "_found", how="last", inclusive=False)
    return both.where("NOT _side").select(*part, on, *[F.col(f"_left.{c}").alias(c) for c in own], *[F.col(f"_found.{c}").alias(prefix + c) for c in columns])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and continue from the written copy.

    Reports build many steps on the same ordered stream; each step joins a
    stream with a summary of itself, so without a cut the plan grows with
    every step and every branch repeats the work below it. The copy is
    Parquet: small, and each branch reads only the columns it needs. It
    survives lost executors, because it lives in the shared folder.
    """
    from ticksmith.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ticksmith/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
