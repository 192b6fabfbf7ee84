"""Calendar and time-zone arithmetic.

Timestamps are stored as zone-less values holding UTC.  Local wall-clock values
come from ``convert_timezone('UTC', zone, ts)``; dates of a timestamp are taken
with ``to_date`` on the (UTC or local) wall clock.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOME_ZONE = "America/Denver"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def local_ts(ts, zone=HOME_ZONE) -> Column:
    """Wall-clock time in ``zone`` (a zone name or a Column of zone names) of a UTC timestamp."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _c(ts))


def local_date(ts, zone=HOME_ZONE) -> Column:
    """Local calendar date in ``zone`` of a UTC timestamp."""
    return F.to_date(local_ts(ts, zone))


def local_day_range(ts, first=None, last=None, zone=HOME_ZONE) -> Column:
    """``ts`` (UTC, zone-less) falls on a local day of ``zone`` in ``[first, last]``; either end may be open.

    Local time is within 14 hours of UTC, so a local day starts and ends inside
    the UTC days around it.  Besides the exact test on the converted value, the
    predicate bounds the raw column by whole UTC days - a plain comparison with a
    constant that reaches the parquet scan and skips row groups and day
    partitions outside the range.
    """
    c = _c(ts)
    d = local_date(c, zone)
    cond = F.lit(True)
    if first is not None:
        f = as_date(first)
        cond = cond & (c >= lit_ts(f - dt.timedelta(days=1))) & (d >= F.lit(f))
    if last is not None:
        la = as_date(last)
        cond = cond & (c < lit_ts(la + dt.timedelta(days=2))) & (d <= F.lit(la))
    return cond


def utc_date(ts) -> Column:
    """Calendar date of a UTC timestamp."""
    return F.to_date(_c(ts))


def monday(d) -> Column:
    """Monday on or before a date (ISO week start)."""
    return F.to_date(F.date_trunc("week", _c(d)))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def day_end(d) -> Column:
    """Exclusive end of a day: midnight after ``d``, as a timestamp without zone."""
    return F.to_timestamp_ntz(F.date_add(_c(d), 1).cast("string"))


def day_start(d) -> Column:
    """Midnight at the start of ``d`` as a timestamp without zone."""
    return F.to_timestamp_ntz(_c(d).cast("string"))


def month_boundaries(a, b) -> Column:
    """Number of month boundaries crossed from ``a`` to ``b`` (31 Jan -> 1 Feb is 1)."""
    a, b = _c(a), _c(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def as_date(value) -> dt.date:
    """Accept a date or an ISO string for a date parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime, date or ISO string for a timestamp parameter."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def lit_ts(value) -> Column:
    """Timestamp literal without zone."""
    return F.to_timestamp_ntz(F.lit(as_timestamp(value).isoformat(sep=" ")))


def valid_zone_names(spark: SparkSession) -> DataFrame:
    """One-column frame ``zone`` of valid IANA zone names.

    The IANA database has a fixed size (a few hundred names), so the frame is safe
    to broadcast.  Zone names are case-sensitive, so ``AMERICA/DENVER`` is not
    valid.
    """
    names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def day_range(spark: SparkSession, first, last, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive (a small calendar)."""
    return spark.range(1).select(
        F.explode(F.sequence(lit_date(first), lit_date(last), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def fiscal_days(calendar: DataFrame, as_of) -> DataFrame:
    """``day, month_start, fiscal_year, fiscal_month`` for every day of the fiscal months up to ``as_of``.

    Months may have any length: each lasts until the next one begins, the last until ``as_of``.
    """
    end = F.coalesce(F.date_sub(F.lead("month_start").over(Window.orderBy("month_start")), 1), lit_date(as_of))
    months = calendar.where(F.col("month_start") <= lit_date(as_of)).select("month_start", "fiscal_year", "fiscal_month", end.alias("end"))
    return months.select(F.explode(F.sequence("month_start", "end")).alias("day"), "month_start", "fiscal_year", "fiscal_month")


def month_range(spark: SparkSession, first, last, name: str = "month") -> DataFrame:
    """One row per month start from the month of ``first`` to the month of ``last``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.trunc(lit_date(first), "month"), F.trunc(lit_date(last), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias(name)
    )


_EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp (independent of the session zone)."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(_EPOCH)), _c(ts)) / F.lit(1e6)


def seconds_between(a, b) -> Column:
    """``b - a`` in seconds (fractional) for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", _c(a), _c(b)) / F.lit(1e6)
