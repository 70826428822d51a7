"""Command line: ingest a feed into the tick table, or write one report over it.

    python -m ticksmith ingest FEED TICK_TABLE [--text]
    python -m ticksmith fetch UNDERLYING YYYYMMDD-YYYYMMDD FEED TICK_TABLE [--text] [--whitelist LISTS/{}.csv]
    python -m ticksmith follow FEED OUT_FOLDER [--whitelist LISTS/{}.csv]
    python -m ticksmith backfill FEED TICK_TABLE [--text]
    python -m ticksmith report TICK_TABLE OUT_FOLDER {count,turning,mbm,equity,index} [--archive]

A feed is a Parquet table (date, line) or, with --text, text files whose path
names their day. follow takes the text files that arrived since its last run;
backfill adds only records that the table lacks. An archive holds a file per day, underlying and contract.
All run on the session that ``spark-submit`` (or a local master) provides.
"""

from __future__ import annotations

import argparse

from ticksmith import jobs, session
from ticksmith.plans import runner
from ticksmith.sources import backfill, feed, requests, sinks, whitelist


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ticksmith")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="store feed lines (date, line) as the partitioned tick table")
    ingest.add_argument("feed")
    ingest.add_argument("table")
    fetch = sub.add_parser("fetch", help="store one underlying's records of a range of days")
    fetch.add_argument("underlying")
    fetch.add_argument("date_range")
    fetch.add_argument("feed")
    fetch.add_argument("table")
    fetch.add_argument("--whitelist", help="CSV files of the contracts to keep, with {} for the day")
    follow = sub.add_parser("follow", help="store the records of text files as they arrive, each once")
    follow.add_argument("feed")
    follow.add_argument("out")
    follow.add_argument("--whitelist", help="CSV files of the contracts to keep, with {} for the day")
    fill = sub.add_parser("backfill", help="add the records that a stored table lacks")
    fill.add_argument("feed")
    fill.add_argument("table")
    for command in (ingest, fetch, fill):
        command.add_argument("--text", action="store_true", help="the feed is text files")
    report = sub.add_parser("report", help="write a report as CSV per date and underlying")
    report.add_argument("table")
    report.add_argument("out")
    report.add_argument("kind", choices=sorted(runner.REPORTS))
    report.add_argument("--archive", action="store_true", help="the ticks are stored as DAY/UNDERLYING/PRODUCT files")
    args = parser.parse_args(argv)

    spark = session.build()
    if args.command == "report":
        read = sinks.read_tick_archive if args.archive else sinks.read_ticks
        runner.run(spark, args.table, args.out, args.kind, read)
        return
    if args.command == "follow":
        jobs.live_feed_ingest(spark, args.feed, args.out, whitelist.read_list_files(spark, args.whitelist) if args.whitelist else None)
        return
    lines = feed.read_text_feed(spark, args.feed) if args.text else spark.read.parquet(args.feed).select("date", "line")
    if args.command == "backfill":
        backfill.backfill(spark, args.table, lines)
    elif args.command == "ingest":
        sinks.replace_ticks(feed.feed_records(lines), args.table)
        sinks.write_table(feed.feed_quarantine(lines), args.table.rstrip("/") + "_quarantine", partitions=["date"])
    else:
        request = requests.single_request(spark, args.underlying, args.date_range, args.whitelist)
        lists = whitelist.read_list_files(spark, args.whitelist) if args.whitelist else spark.createDataFrame([], "date string, symbol string")
        sinks.write_ticks(requests.fetch_request_ingest(request, lines, lists), args.table)


if __name__ == "__main__":
    main()
