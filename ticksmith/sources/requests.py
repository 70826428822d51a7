"""Ingest requests: validation, trading-day calendar and the request-driven ingest.

A request names an underlying and an inclusive ``YYYYMMDD-YYYYMMDD`` range;
its trading days are the Monday-to-Friday dates of the range (no holiday
calendar). The ingest of all requests is one plan: requests expand to
(request, day) rows, which join the feed records on day and underlying and,
where a whitelist is named, semi-join the cleaned list of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.scalars import day_of, is_weekday
from ticksmith.sources.feed import FEED_INGEST_SQL, feed_records
from ticksmith.sources.tables import TICK_COLUMNS
from ticksmith.sources.whitelist import WHITELIST_NORMALIZE_SQL, whitelist_normalize

RANGE_PATTERN = r"^([0-9]{8})-([0-9]{8})\z"

# Invalid requests that an error message spells out.
LISTED = 100


class InvalidRequests(ValueError):
    """Raised when a run is asked to process requests that are not valid."""


def fetch_request_validation(requests: DataFrame) -> DataFrame:
    """Check each request; for valid ones give the range ends and the count of trading days."""
    first = F.regexp_extract(F.col("date_range"), RANGE_PATTERN, 1)
    last = F.regexp_extract(F.col("date_range"), RANGE_PATTERN, 2)
    shaped = F.coalesce(F.col("date_range").rlike(RANGE_PATTERN), F.lit(False))
    d0, d1 = day_of(first), day_of(last)
    reason = (
        F.when(F.col("underlying").isNull() | (F.col("underlying") == ""), F.lit("no_underlying"))
        .when(~shaped, F.lit("bad_format"))
        .when(d0.isNull() | d1.isNull(), F.lit("bad_date"))
    )
    checked = requests.select("request_id", reason.alias("reason"), first.alias("_f"), last.alias("_l"))
    ok = F.col("reason").isNull()
    days = F.when(
        day_of("_f") <= day_of("_l"),
        F.size(F.filter(F.sequence(day_of("_f"), day_of("_l")), lambda d: is_weekday(d))),
    ).otherwise(F.lit(0))
    return checked.select(
        "request_id", ok.alias("ok"), "reason",
        F.when(ok, F.col("_f")).alias("first_day"),
        F.when(ok, F.col("_l")).alias("last_day"),
        F.when(ok, days).cast("int").alias("trading_days"),
    )


def require_valid(requests: DataFrame) -> None:
    """Fail the run if a request is not valid, listing the first of them and how many more there are."""
    bad = fetch_request_validation(requests).filter(~F.col("ok")).select("request_id", "reason")
    rows = bad.orderBy("request_id").limit(LISTED).collect()
    if rows:
        listing = ", ".join(f"{r.request_id} ({r.reason})" for r in rows)
        more = f", and {count - LISTED} more" if len(rows) == LISTED and (count := bad.count()) > LISTED else ""
        raise InvalidRequests(f"requests that are not valid: {listing}{more}")


def single_request(spark: SparkSession, underlying: str, date_range: str, list_template: str | None = None) -> DataFrame:
    """A table of one request, which has to be valid."""
    request = spark.createDataFrame(
        [(1, underlying, date_range, list_template)], "request_id long, underlying string, date_range string, list_template string"
    )
    require_valid(request)
    return request


def trading_days(requests: DataFrame) -> DataFrame:
    """One row per valid request and Monday-to-Friday day of its inclusive range."""
    v = fetch_request_validation(requests).filter(F.col("ok"))
    d0, d1 = day_of("first_day"), day_of("last_day")
    days = F.when(d0 <= d1, F.sequence(d0, d1)).otherwise(F.array().cast("array<date>"))
    out = v.select("request_id", F.explode(days).alias("_d")).filter(is_weekday(F.col("_d")))
    return out.select("request_id", F.date_format("_d", "yyyyMMdd").alias("day"))


def ticks_in_trading_days(ticks: DataFrame, start: str, end: str) -> DataFrame:
    """Stored ticks whose day is a real Monday-to-Friday date within ``start``..``end``."""
    d = day_of(F.col("date"))
    keep = d.isNotNull() & is_weekday(d) & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
    return ticks.filter(F.coalesce(keep, F.lit(False)))


def fetch_request_ingest(requests: DataFrame, lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Feed records of every valid request's underlying on its trading days, whitelisted where named."""
    days = trading_days(requests)
    req = requests.select("request_id", F.col("underlying").alias("_req_underlying"), "list_template")
    days = days.join(req, "request_id")
    # A symbol that starts with "U_" has as its underlying the part of U before U's first '_', so
    # that part joins by equality (spreading the join over underlyings, not just days) and the
    # prefix test stays as the exact condition.
    days = days.withColumn("_req_root", F.substring_index(F.col("_req_underlying"), "_", 1))
    records = feed_records(lines)
    prefix_ok = F.col("c6").startswith(F.concat(F.col("_req_underlying"), F.lit("_")))
    same_root = records["underlying"] == days["_req_root"]
    joined = records.join(days, (records["date"] == days["day"]) & same_root & prefix_ok, "inner")
    listed = whitelist_normalize(lists).select(F.col("date").alias("_ld"), F.col("product").alias("_lp"))
    checked = joined.join(listed, (F.col("date") == F.col("_ld")) & (F.col("product") == F.col("_lp")), "left")
    wanted = F.col("list_template").isNull() | F.col("_lp").isNotNull()
    return checked.filter(wanted).select("request_id", *TICK_COLUMNS)


# Reference SQL (DuckDB) over ``fetch_requests``, ``feed_lines``, ``symbol_lists`` and ``option_ticks``.
_VALID_CTE_SQL = """
WITH r AS (
  SELECT request_id, underlying, list_template,
         regexp_extract(date_range, '^([0-9]{8})-([0-9]{8})$', 1) AS f,
         regexp_extract(date_range, '^([0-9]{8})-([0-9]{8})$', 2) AS l,
         coalesce(regexp_full_match(date_range, '[0-9]{8}-[0-9]{8}'), false) AS shaped
  FROM fetch_requests),
v AS (
  SELECT *, CASE WHEN underlying IS NULL OR underlying = '' THEN 'no_underlying'
                 WHEN NOT shaped THEN 'bad_format'
                 WHEN strftime(try_strptime(f, '%Y%m%d'), '%Y%m%d') IS DISTINCT FROM f
                   OR strftime(try_strptime(l, '%Y%m%d'), '%Y%m%d') IS DISTINCT FROM l THEN 'bad_date' END AS reason
  FROM r),
days AS (
  SELECT request_id, underlying, list_template, strftime(d, '%Y%m%d') AS day
  FROM v, LATERAL (SELECT unnest(generate_series(CAST(strptime(v.f, '%Y%m%d') AS DATE),
                                                 CAST(strptime(v.l, '%Y%m%d') AS DATE), INTERVAL 1 DAY)) AS d)
  WHERE v.reason IS NULL AND isodow(d) <= 5)
"""
FETCH_REQUEST_VALIDATION_SQL = _VALID_CTE_SQL + """
SELECT v.request_id, v.reason IS NULL AS ok, v.reason,
       CASE WHEN v.reason IS NULL THEN f END AS first_day, CASE WHEN v.reason IS NULL THEN l END AS last_day,
       CASE WHEN v.reason IS NULL THEN CAST(coalesce(c.n, 0) AS INTEGER) END AS trading_days
FROM v LEFT JOIN (SELECT request_id, count(*) AS n FROM days GROUP BY request_id) c USING (request_id)"""
TRADING_DAYS_SQL = _VALID_CTE_SQL + "SELECT request_id, day FROM days"
TICKS_IN_TRADING_DAYS_SQL = """
SELECT * FROM option_ticks
WHERE coalesce(regexp_full_match(date, '[0-9]{8}') AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
               AND isodow(try_strptime(date, '%Y%m%d')) <= 5 AND date BETWEEN '20310303' AND '20310328', false)"""
FETCH_REQUEST_INGEST_SQL = _VALID_CTE_SQL + f""",
rec AS ({FEED_INGEST_SQL.replace("WITH t AS", "SELECT * FROM (WITH t AS", 1)})),
wl AS ({WHITELIST_NORMALIZE_SQL})
SELECT d.request_id, rec.* FROM days d JOIN rec ON rec.date = d.day AND starts_with(rec.c6, d.underlying || '_')
WHERE d.list_template IS NULL
   OR EXISTS (SELECT 1 FROM wl WHERE wl.date = rec.date AND wl.product = rec.product)"""
