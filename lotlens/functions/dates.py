"""Date and time expressions that do not depend on the session time zone.

Snapshot stamps are ``yyyyMMddHHmm`` in UTC and days are ``yyyyMMdd`` text.
Parsing appends an explicit ``Z`` offset, so the result is the same instant on
any cluster; days and hours are derived from epoch numbers, not from the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import col_


def parse_stamp(c: Column | str) -> Column:
    """Strict ``yyyyMMddHHmm`` (UTC) to TIMESTAMP; null unless exactly 12 digits of a real time."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{12}$"),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMddHHmmX")))


def parse_day(c: Column | str) -> Column:
    """Strict ``yyyyMMdd`` to DATE; null unless exactly 8 digits of a calendar date."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_day(c: Column | str) -> Column:
    """True when the text is a strict ``yyyyMMdd`` calendar date (false for null)."""
    return F.coalesce(parse_day(c).isNotNull(), F.lit(False))


def day_text(d: Column) -> Column:
    """DATE to ``yyyyMMdd`` (formatting a DATE does not involve a time zone)."""
    return F.date_format(d, "yyyyMMdd")


def epoch_ms_to_day(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar day as ``yyyyMMdd``."""
    return day_text(F.date_from_unix_date(F.floor(col_(ms) / F.lit(86_400_000)).cast("int")))


def day_epoch_ms(day: Column | str) -> Column:
    """``yyyyMMdd`` to epoch milliseconds of 00:00 UTC that day (null if invalid)."""
    return F.unix_date(parse_day(day)).cast("bigint") * F.lit(86_400_000)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_seconds(col_(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def truncate_to_hour(ts: Column | str) -> Column:
    """The start of the UTC hour containing ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / F.lit(3600)) * F.lit(3600))
