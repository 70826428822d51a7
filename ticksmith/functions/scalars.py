"""Column expressions shared by ingest and reports (all native Spark functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as the feed writes it: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DIGITS = r"^[0-9]+\z"
DATE_8 = r"^[0-9]{8}\z"

# Microseconds in one minute and at the 09:30:00 open.
MINUTE_US = 60_000_000
OPEN_US = 34_200_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number; false for null, '', '-', 'N/A', '1..05'."""
    return F.coalesce(_col(c).rlike(PLAIN_NUMBER), F.lit(False))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; false for null."""
    return F.coalesce(_col(c).rlike(DIGITS), F.lit(False))


def as_price(c: Column | str) -> Column:
    """Written price as a double rounded to 2 places (null when unreadable)."""
    return F.round(_col(c).try_cast("double"), 2)


def as_size(c: Column | str) -> Column:
    """Written size rounded to a whole number, as int (null when unreadable)."""
    return F.round(_col(c).try_cast("double"), 0).try_cast("int")


def clock_text(c2: Column | str) -> Column:
    """Render an eleven-digit tick time as ``HH:MM:SS.fraction``.

    The first five digits are whole seconds of day, on a clock with no zone
    offset; the remaining digits are kept as written after a dot. Text that
    is not at least five digits gives null.
    """
    t = _col(c2)
    secs = F.substring(t, 1, 5).try_cast("long")
    hh = F.pmod(F.floor(secs / 3600), F.lit(24))
    mm = F.pmod(F.floor(secs / 60), F.lit(60))
    ss = F.pmod(secs, F.lit(60))
    text = F.concat(
        F.format_string("%02d:%02d:%02d", hh.cast("int"), mm.cast("int"), ss.cast("int")),
        F.lit("."),
        F.substr(t, F.lit(6)),
    )
    return F.when(F.coalesce(t.rlike(r"^[0-9]{5,}\z"), F.lit(False)), text)


def day_of(date_text: Column | str) -> Column:
    """Parse ``YYYYMMDD`` text into a date; null unless it is a real calendar date."""
    t = _col(date_text)
    parsed = F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date")
    exact = F.date_format(parsed, "yyyyMMdd") == t
    return F.when(F.coalesce(t.rlike(DATE_8), F.lit(False)) & F.coalesce(exact, F.lit(False)), parsed)


def is_weekday(d: Column) -> Column:
    """Monday to Friday (Spark's dayofweek: 1 is Sunday, 7 Saturday)."""
    return F.dayofweek(d).between(2, 6)


def is_trading_day(date_text: Column | str) -> Column:
    """True when the text is a real ``YYYYMMDD`` date falling Monday to Friday."""
    d = day_of(date_text)
    return F.coalesce(d.isNotNull() & is_weekday(d), F.lit(False))


def trade_side(price: Column, midpoint: Column) -> Column:
    """'b' above the midpoint, 's' below, 'm' equal; null when either is null."""
    return (
        F.when(price > midpoint, F.lit("b"))
        .when(price < midpoint, F.lit("s"))
        .when(price == midpoint, F.lit("m"))
    )


def midnight(date_text: Column | str) -> Column:
    """Midnight (timestamp without zone) of a ``YYYYMMDD`` day; null when malformed."""
    return F.try_to_timestamp(_col(date_text), F.lit("yyyyMMdd")).cast("timestamp_ntz")


def at_time(date_text: Column | str, time_us: Column | str) -> Column:
    """Timestamp (no zone) of a ``YYYYMMDD`` day plus microseconds of day."""
    return F.timestamp_add("MICROSECOND", _col(time_us), midnight(date_text))


def minute_floor_us(time_us: Column | str) -> Column:
    """Microsecond-of-day time cut down to its whole minute."""
    return F.floor(_col(time_us) / MINUTE_US).cast("long") * MINUTE_US


def minute_of(date_text: Column | str, time_us: Column | str) -> Column:
    """The trading day at midnight plus a microsecond-of-day time, cut to the minute."""
    return at_time(date_text, minute_floor_us(time_us))


# Reference SQL (DuckDB) over ``option_ticks``: clock text of every distinct raw time.
CONVERT_TIME_SQL = """
SELECT c2, CASE WHEN regexp_full_match(c2, '[0-9]{5,}') THEN
         printf('%02d:%02d:%02d', (CAST(c2[1:5] AS BIGINT) // 3600) % 24, (CAST(c2[1:5] AS BIGINT) // 60) % 60,
                CAST(c2[1:5] AS BIGINT) % 60) || '.' || c2[6:] END AS clock
FROM (SELECT DISTINCT c2 FROM option_ticks)"""
