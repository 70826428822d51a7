"""Jobs over a data folder: each reads the stored tables it needs and returns a DataFrame.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet dataset per table (``option_ticks``, ``feed_lines``,
``symbol_lists``, ``fetch_requests``), and returns the plan without running
it, except for the jobs that write (stored tables, report files, streams):
those write below the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.scalars import clock_text
from ticksmith.operators import prep, streams
from ticksmith.operators.sequence import materialize
from ticksmith.plans import count, equity, index, mbm, nbbo, runner, trading, turning
from ticksmith.session import checkpoint_dir
from ticksmith.sources import backfill, feed, loose, requests, sinks, tables, whitelist
from ticksmith.streaming import count_stream, feed_stream


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return tables.option_ticks(spark, folder)


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return prep.prepare(_ticks(spark, folder))


def _work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job, below the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "ticksmith", f"{name}-{uuid.uuid4().hex}")


def _output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job over the tables of ``folder`` keeps its output: the same place in each run, so a rerun replaces it."""
    return os.path.join(checkpoint_dir(spark), "ticksmith", f"{name}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")


# Typed ticks and quality ---------------------------------------------------

def prep_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tick table in the quote layout, repeats counted once, unreadable rows left out.

    The typed table is stored partitioned by date and underlying, the
    unreadable rows with their reason beside it as a quarantine table; the
    stored typed table is returned.
    """
    work = _output_dir(spark, folder, "prep-quotes")
    ticks = _ticks(spark, folder)
    typed = prep.prepare(ticks)
    sinks.write_table(typed, os.path.join(work, "typed"))
    sinks.write_table(prep.bad_ticks(ticks), os.path.join(work, "quarantine"))
    return sinks.read_table(spark, os.path.join(work, "typed"), typed.schema)


def tick_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row, repeat, type, unreadable and pre-open counts per contract and day."""
    return prep.tick_quality_summary(_ticks(spark, folder))


def convert_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw tick time with its clock text."""
    times = _ticks(spark, folder).select("c2").distinct()
    return times.select("c2", clock_text(F.col("c2")).alias("clock"))


# Stream views ---------------------------------------------------------------

def quote_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes so far at every tick of a contract's day."""
    return streams.quote_ordinal(_prepared(spark, folder))


def tick_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position and quotes so far within each exchange of a contract's day."""
    return streams.tick_row_index(_prepared(spark, folder))


def ffill_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared ticks with missing exchange and condition carried forward."""
    return streams.ffill_quotes(_prepared(spark, folder))


def quote_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Time until the next non-trade tick."""
    return streams.quote_dwell(_prepared(spark, folder))


def quote_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each quote with the next quote of its contract's day."""
    return streams.quote_pairs(_prepared(spark, folder))


def ticks_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """First and last five ticks of every contract's day."""
    return streams.ticks_head_tail(_prepared(spark, folder), 5)


def trade_side(spark: SparkSession, folder: str) -> DataFrame:
    """Trades against the midpoint of the quote before them."""
    return streams.trade_side(_prepared(spark, folder))


# Count report -----------------------------------------------------------------

def _written_report(spark: SparkSession, folder: str, kind: str, added: tuple[str, ...] = ("underlying",)) -> DataFrame:
    """Report ``kind`` written by the runner as CSV per date and underlying, read back without the ``added`` columns.

    A rerun over the same tables takes the place of the output before.
    """
    out = os.path.join(_output_dir(spark, folder, "reports"), kind)
    written = runner.run(spark, f"{folder.rstrip('/')}/option_ticks.parquet", out, kind)
    return sinks.read_report_csv(spark, out, written.schema).drop(*added)


def count_cc(spark: SparkSession, folder: str) -> DataFrame:
    """The count report over all contracts and days, written as CSV and read back."""
    return _written_report(spark, folder, "count", added=())


def condition_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per contract, day and condition value."""
    return count.condition_counts_long(_prepared(spark, folder))


def underlying_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The count report rolled up to underlying and day."""
    return count.underlying_condition_counts(_prepared(spark, folder))


def condition_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The count report kept by a stream over the tick table, read back after it caught up."""
    work = _work_dir(spark, "condition-counts")
    result = os.path.join(work, "counts")
    count_stream.count_stream(spark, tables.stream_path(folder, "option_ticks"), result, os.path.join(work, "checkpoint"))
    return count_stream.read_counts(spark, result)


# Turning report -----------------------------------------------------------------

def turning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quote pairs where the next quote lifts the bid or lowers the offer, written as CSV and read back."""
    return _written_report(spark, folder, "turning")


def turning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes, pairs and turning pairs per contract and day."""
    return turning.turning_summary(_prepared(spark, folder))


# Minute report ---------------------------------------------------------------------

def stream_minute_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last minute with a non-trade tick."""
    return mbm.stream_minute_span(_prepared(spark, folder))


def mbm_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Minute boundaries of the minute report."""
    return mbm.mbm_grid(_prepared(spark, folder))


def minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Closing prices and condition time shares per contract and minute, written as CSV and read back."""
    return _written_report(spark, folder, "mbm")


# Best bid and offer -------------------------------------------------------------------

def quote_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One quote entry per sequence number and exchange."""
    return nbbo.quote_pivot(_prepared(spark, folder))


def exchange_quote_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Each exchange's latest quote at every quote step."""
    return nbbo.exchange_quote_carry(_prepared(spark, folder))


def nbbo_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Exchanges quoting each contract's day, in flag order."""
    return nbbo.nbbo_exchanges(_prepared(spark, folder))


def best_bid_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Best bid and offer after every quote step, with flags of the exchanges at the best."""
    return nbbo.nbbo(prep.prepare_rows(_ticks(spark, folder)))


def execution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of each exchange against the best prices just before them."""
    return trading.execution_quality(_prepared(spark, folder))


def best_price_presence(spark: SparkSession, folder: str) -> DataFrame:
    """How long each exchange stood at the best bid and offer."""
    ticks = _ticks(spark, folder)
    return trading.best_price_presence(ticks, prep.prepare_rows(ticks))


def trade_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and volume of each contract's trades by the minute."""
    return trading.trade_minute_bars(_prepared(spark, folder))


def option_chain_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closing quotes and volume of calls and puts by expiry and strike."""
    return trading.option_chain_close(_prepared(spark, folder))


def implied_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Implied volatility of each strike and expiry at the end of each day."""
    return trading.implied_volatility(trading.option_chain_close(_prepared(spark, folder)))


# Equity trade report -----------------------------------------------------------------

def equity_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes and eligible trades (I, S, a, j) with the exchange's quote count so far."""
    return equity.equity_scope(_prepared(spark, folder))


def equity_q1(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible trade's reference quote on its exchange."""
    return equity.equity_q1(_prepared(spark, folder))


def equity_q5(spark: SparkSession, folder: str) -> DataFrame:
    """Where the quoted level each eligible trade hit began (q5) and the quote that broke it."""
    return equity.equity_q5(_prepared(spark, folder))


def equity_q5_nbbo(spark: SparkSession, folder: str) -> DataFrame:
    """Best-price state two quote steps before each trade's q5."""
    return equity.equity_q5_nbbo(_prepared(spark, folder))


def equity_context(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes five before to four after each trade's reference quote on its exchange."""
    return equity.equity_context(_prepared(spark, folder))


def trade_fill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each eligible trade visibly consumed the quote before it on its exchange."""
    return equity.trade_fill_check(_prepared(spark, folder))


def equity_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of eligible trades per contract and day that visibly consumed the quote before them."""
    return equity.equity_fill_rate(_prepared(spark, folder))


def equity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The equity trade report, one wide row per eligible trade."""
    return equity.equity_report(materialize(_prepared(spark, folder)))


# Index trade report --------------------------------------------------------------------

def index_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes and I or S trades with the contract's quote count so far; trades carry size and price."""
    return index.index_scope(_ticks(spark, folder))


def fill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each I or S trade against the seven quotes ending at the one before it: could it have filled them?"""
    return index.fill_check(_ticks(spark, folder))


def index_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each I or S trade matched alone to the latest quote it could have filled."""
    return index.index_match(_ticks(spark, folder))


def index_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Matches after pairing unmatched split trades with the next trade at the same price and quote."""
    return index.index_sweep(_ticks(spark, folder))


def index_level_start(spark: SparkSession, folder: str) -> DataFrame:
    """Start of the price level of each trade's matched quote, and the quote before it."""
    return index.index_level_start(_ticks(spark, folder))


def index_q2_q4_q5(spark: SparkSession, folder: str) -> DataFrame:
    """Around each matched quote: last A quote at or before it, next A quote, next quote."""
    return index.index_q2_q4_q5(_ticks(spark, folder))


def index_context(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes at fixed offsets around each trade's preceding quote, under the report's labels."""
    return index.index_context(_ticks(spark, folder))


def index_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trade fields of the index report: match flag, size, price, midpoint, code, time to fill."""
    return index.index_trade_summary(_ticks(spark, folder))


def index_report(spark: SparkSession, folder: str) -> DataFrame:
    """The index trade report, one wide row per I or S trade."""
    return index.index_report(_ticks(spark, folder))


def index_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of I or S trades per contract and day that found no filled quote, and its complement."""
    return index.index_match_rate(_ticks(spark, folder))


def index_match_rate_by_underlying(spark: SparkSession, folder: str) -> DataFrame:
    """The index report's unmatched share per underlying and day."""
    return index.index_match_rate_by_underlying(_ticks(spark, folder))


# Ingest -----------------------------------------------------------------------------------

def tick_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty feed line split into fields."""
    return feed.tick_parse(tables.feed_lines(spark, folder)).drop("line")


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records stored as the tick table, then read back from it; other lines are stored beside it with the reason."""
    work = _output_dir(spark, folder, "feed-ingest")
    out, lines = os.path.join(work, "ticks"), tables.feed_lines(spark, folder)
    sinks.replace_ticks(feed.feed_records(lines), out)
    sinks.write_table(feed.feed_quarantine(lines), os.path.join(work, "quarantine"), partitions=["date"])
    return sinks.read_ticks(spark, out)


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that are not stored, with the reason."""
    return feed.feed_quarantine(tables.feed_lines(spark, folder))


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed ingested by a stream that ran until it caught up, read back from its table."""
    work = _work_dir(spark, "feed-stream")
    table = os.path.join(work, "ticks")
    feed_stream.ingest_feed_stream(
        spark, tables.stream_path(folder, "feed_lines"), table, os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"),
    )
    return feed_stream.read_ingested(spark, table)


def live_feed_ingest(spark: SparkSession, feed_files: str, out: str, lists: DataFrame | None = None) -> DataFrame:
    """The text files of a live feed that arrived so far, followed as a stream, and all records stored until now.

    Each file holds lines of the day that its name or folder gives. Run it
    again (or after a stop) with the same ``out`` to go on where it was.
    ``lists`` (date, symbol) keeps the contracts listed for their day.
    """
    names = ("ticks", "quarantine", "checkpoint")
    feed_stream.ingest_feed_stream(spark, feed_files, *(os.path.join(out, name) for name in names), text=True, lists=lists)
    return feed_stream.read_ingested(spark, os.path.join(out, "ticks"))


def symbol_ingest(spark: SparkSession, feed_files: str, out: str, symbol: str, date_range: str, list_template: str | None = None) -> DataFrame:
    """The records of one underlying on the trading days of a range (``YYYYMMDD-YYYYMMDD``), from text files, stored as a table of their own.

    ``list_template`` names CSV files of the contracts to keep, with ``{}`` for
    the day. Fails before anything is written if symbol or range isn't valid.
    A rerun takes the place of what ``out`` held.
    """
    request = requests.single_request(spark, symbol, date_range, list_template)
    first, last = date_range.split("-")
    # A condition on the files' names: other days' files aren't opened.
    lines = feed.read_text_feed(spark, feed_files).where(F.col("date").between(first, last))
    lists = whitelist.read_list_files(spark, list_template) if list_template else spark.createDataFrame([], "date string, symbol string")
    sinks.replace_ticks(requests.fetch_request_ingest(request, lines, lists), out)
    return sinks.read_ticks(spark, out)


def tick_backfill(spark: SparkSession, ticks: str, lines: DataFrame) -> DataFrame:
    """The stored tick table at ``ticks`` after the records that it lacked were added from a fresh copy of the feed."""
    backfill.backfill(spark, ticks, lines)
    return sinks.read_ticks(spark, ticks)


def fetch_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each ingest request checked, with its range ends and count of trading days."""
    return requests.fetch_request_validation(tables.fetch_requests(spark, folder))


def trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-to-Friday days of each valid request's inclusive range."""
    return requests.trading_days(tables.fetch_requests(spark, folder))


# Inclusive day range of ticks_in_trading_days when none is given: the span the tick tables cover.
TRADING_RANGE = ("20310303", "20310328")


def ticks_in_trading_days(spark: SparkSession, folder: str, start: str = TRADING_RANGE[0],
                          end: str = TRADING_RANGE[1]) -> DataFrame:
    """Stored ticks on Monday-to-Friday days within ``start``..``end`` (YYYYMMDD, inclusive)."""
    return requests.ticks_in_trading_days(_ticks(spark, folder), start, end)


def fetch_request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records of every valid request, whitelisted where the request names a list.

    Requests that are not valid are left out; the records are stored per
    request, date and underlying, and the stored rows are returned.
    """
    records = requests.fetch_request_ingest(
        tables.fetch_requests(spark, folder), tables.feed_lines(spark, folder), tables.symbol_lists(spark, folder)
    )
    out = os.path.join(_output_dir(spark, folder, "fetch-requests"), "ticks")
    levels = ["request_id", *sinks.PARTITIONS]
    sinks.write_table(records, out, partitions=levels)
    return sinks.read_table(spark, out, records.schema, partitions=levels)


def whitelist_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day whitelists cleaned to distinct products."""
    return whitelist.whitelist_normalize(tables.symbol_lists(spark, folder))


def whitelist_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks whose contract is on the whitelist of their day."""
    return whitelist.whitelist_semi(_ticks(spark, folder), tables.symbol_lists(spark, folder))


# Report files ------------------------------------------------------------------------------

def report_runner(spark: SparkSession, folder: str) -> DataFrame:
    """The count report written as CSV per date and underlying by the runner, read back."""
    return _written_report(spark, folder, "count", added=())


def report_runner_all(spark: SparkSession, folder: str) -> DataFrame:
    """All kinds of report written in one run, with the rows of each written file."""
    return runner.run_all(spark, f"{folder.rstrip('/')}/option_ticks.parquet", _output_dir(spark, folder, "all-reports"))


def requested_reports(spark: SparkSession, folder: str, kind: str = "mbm") -> DataFrame:
    """A report on the ticks of each valid ingest request, as if each had a tick table of its own.

    The requests that are not valid are stored beside it with the reason.
    """
    asked = tables.fetch_requests(spark, folder)
    records = requests.fetch_request_ingest(asked, tables.feed_lines(spark, folder), tables.symbol_lists(spark, folder))
    out = _output_dir(spark, folder, f"requested-{kind}")
    refused = requests.fetch_request_validation(asked).where("NOT ok").select("request_id", "reason")
    sinks.write_table(refused, os.path.join(out, "refused"), partitions=[])
    return runner.run_apart(spark, materialize(records), os.path.join(out, "report"), kind, ["request_id"])


def loose_file_best_prices(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Best prices over tick files from elsewhere, whose columns are told by position.

    They are stored as Parquet by day below ``out``, the equity trade report of
    the same ticks beside them; the stored best prices are returned.
    """
    prepared = materialize(prep.prepare(loose.read_loose_ticks(spark, files)))
    best, trades = nbbo.nbbo(prepared), equity.equity_report(prepared)
    sinks.write_table(best, os.path.join(out, "best-prices"), partitions=["date"])
    sinks.write_table(trades, os.path.join(out, "equity-report"), partitions=["date"])
    return sinks.read_table(spark, os.path.join(out, "best-prices"), best.schema, partitions=["date"])


def archive_report(spark: SparkSession, archive: str, out: str, kind: str = "mbm") -> DataFrame:
    """A report on an archive of tick files by day, underlying and contract; equal contract names under two underlyings stay apart.

    It is written as CSV per date and underlying below ``out`` and read back.
    Fails on an unknown kind, and on a folder that is missing or has no files.
    """
    return runner.run_apart(spark, sinks.read_tick_archive(spark, archive), out, kind, ["underlying"])
