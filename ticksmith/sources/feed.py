"""Raw feed lines into tick records.

A feed line is up to fifteen fields split by single blanks. Lines are parsed
with native string functions only: trailing blanks and carriage returns are
cut, the text is split, and fields past the end of a short line are null.
A record line has 12 to 15 fields, type 'F@' or 'FT', an eleven-digit time,
a digit sequence number and a symbol containing '_'; it is stored under the
day it was fetched for, when that day is a real Monday-to-Friday date.
Everything else is quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.scalars import is_trading_day
from ticksmith.sources.tables import RAW_FIELDS, TICK_COLUMNS

RECORD_TYPES = ["F@", "FT"]
MIN_FIELDS = 12
MAX_FIELDS = 15


#: The number that Spark gives each file it writes; its digits are no day.
_FILE_NUMBER = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def file_day() -> Column:
    """The day of the file a row comes from: the last run of eight digits in the file's name, or else in its folder's."""
    name = F.regexp_replace(F.substring_index(F.col("_metadata.file_path"), "/", -2), _FILE_NUMBER, "")
    return F.regexp_extract(name, r"^.*(?<![0-9])([0-9]{8})(?![0-9])", 1)


def read_text_feed(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (date, line) from text files, each of one day (see :func:`file_day`); only a line feed ends a line.

    ``path`` is a folder of files or a pattern; give the folders of days as a
    pattern (``feed/*``). With ``stream`` the files are followed as they arrive.
    """
    reader = (spark.readStream if stream else spark.read).option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(file_day().alias("date"), F.col("value").alias("line"))


def clean_text(line: Column) -> Column:
    """The line without trailing blanks and carriage returns."""
    return F.regexp_replace(line, r"[ \r]+\z", "")


def underlying_of(c6: Column) -> Column:
    """Symbol text before its first '_' (the whole symbol when it has none)."""
    return F.substring_index(c6, "_", 1)


def product_of(c6: Column) -> Column:
    """Symbol with every '_' removed."""
    return F.regexp_replace(c6, "_", "")


def tick_parse(lines: DataFrame) -> DataFrame:
    """Split every non-empty feed line into fields, without judging validity."""
    text = clean_text(F.col("line"))
    parts = lines.select("date", "line", text.alias("_text")).filter(F.col("_text") != "")
    parts = parts.withColumn("_f", F.split(F.col("_text"), " ", -1))
    fields = [F.get(F.col("_f"), i).alias(name) for i, name in enumerate(RAW_FIELDS)]
    parsed = parts.select("date", "line", F.size("_f").cast("int").alias("n_fields"), *fields)
    return parsed.select(
        "n_fields", "date",
        underlying_of(F.col("c6")).alias("underlying"),
        product_of(F.col("c6")).alias("product"),
        *RAW_FIELDS,
        "line",
    )


def _reason() -> Column:
    n = F.col("n_fields")
    return (
        F.when(F.col("n_fields").isNull(), F.lit("blank"))
        .when(~F.coalesce(F.col("c1").isin(*RECORD_TYPES), F.lit(False)), F.lit("not_tick"))
        .when((n < MIN_FIELDS) | (n > MAX_FIELDS), F.lit("field_count"))
        .when(~F.coalesce(F.col("c2").rlike(r"^[0-9]{11}\z"), F.lit(False)), F.lit("bad_time"))
        .when(~F.coalesce(F.col("c3").rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_seq"))
        .when(~F.coalesce(F.col("c6").contains("_"), F.lit(False)), F.lit("bad_symbol"))
        .when(~is_trading_day(F.col("date")), F.lit("bad_date"))
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every feed line, parsed, with ``reason`` null for record lines."""
    text = clean_text(F.col("line"))
    split = F.when(text != "", F.split(text, " ", -1))
    # Unpacked from an array, the day and the split line are made once. As plain columns they would be
    # put into each condition of a filter on the reason, and made again for each.
    parts = lines.select(F.inline(F.array(F.struct("date", "line", split.alias("_f")))))
    fields = [F.get(F.col("_f"), i).alias(name) for i, name in enumerate(RAW_FIELDS)]
    parsed = parts.select("date", "line", F.size("_f").alias("_n"), *fields)
    parsed = parsed.withColumn("n_fields", F.when(F.col("_n") >= 0, F.col("_n").cast("int"))).drop("_n")
    return parsed.withColumn("reason", _reason()).withColumns({
        "underlying": underlying_of(F.col("c6")),
        "product": product_of(F.col("c6")),
    })


def feed_records(lines: DataFrame) -> DataFrame:
    """The stored tick rows of a feed: one per record line on a trading day, repeats kept."""
    return judged_lines(lines).filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Feed lines that are not stored, with the first reason each was rejected."""
    return judged_lines(lines).filter(F.col("reason").isNotNull()).select("date", "line", "reason")


# Reference SQL (DuckDB) over ``feed_lines``.
_PARSED_CTE_SQL = """
WITH t AS (SELECT date, line, regexp_replace(line, '[ \\r]+$', '') AS txt FROM feed_lines),
s AS (SELECT date, line, txt, CASE WHEN txt <> '' THEN string_split(txt, ' ') END AS f FROM t),
p AS (SELECT date, line, CAST(len(f) AS INTEGER) AS n_fields,
             """ + ", ".join(f"f[{i}] AS c{i}" for i in range(1, 16)) + """
      FROM s),
j AS (SELECT *, split_part(c6, '_', 1) AS underlying, replace(c6, '_', '') AS product,
        CASE WHEN n_fields IS NULL THEN 'blank'
             WHEN c1 IS NULL OR c1 NOT IN ('F@', 'FT') THEN 'not_tick'
             WHEN n_fields < 12 OR n_fields > 15 THEN 'field_count'
             WHEN NOT coalesce(regexp_full_match(c2, '[0-9]{11}'), false) THEN 'bad_time'
             WHEN NOT coalesce(regexp_full_match(c3, '[0-9]+'), false) THEN 'bad_seq'
             WHEN NOT coalesce(contains(c6, '_'), false) THEN 'bad_symbol'
             WHEN NOT coalesce(regexp_full_match(date, '[0-9]{8}')
                               AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date
                               AND isodow(try_strptime(date, '%Y%m%d')) <= 5, false) THEN 'bad_date'
        END AS reason
      FROM p)
"""
TICK_PARSE_SQL = _PARSED_CTE_SQL + """
SELECT n_fields, date, underlying, product, """ + ", ".join(f"c{i}" for i in range(1, 16)) + """
FROM j WHERE n_fields IS NOT NULL"""
FEED_INGEST_SQL = _PARSED_CTE_SQL + """
SELECT date, underlying, product, """ + ", ".join(f"c{i}" for i in range(1, 16)) + """
FROM j WHERE reason IS NULL"""
FEED_LINE_QUARANTINE_SQL = _PARSED_CTE_SQL + "SELECT date, line, reason FROM j WHERE reason IS NOT NULL"
