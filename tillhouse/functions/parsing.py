"""Lenient parsing of landed text and numbers.

Landed feeds carry impossible dates, odd separators and amounts that overflow the
money type.  These helpers turn a value that does not fit into NULL instead of
failing the whole job (Spark runs with ANSI casts on), so quality rules can see and
count the bad rows.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Shapes accepted for landed dates and date-times.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "UCT"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``, rounding half up; NULL when it does not fit."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def lenient_int(c: Column | str) -> Column:
    """Integer part (toward zero) of a number; NULL for NaN or out of range."""
    return _col(c).try_cast("int")


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for any other shape or an impossible date."""
    c = _col(c)
    # A cast reads this shape several times faster than a parser that is given a format.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def iso_date_prefix(c: Column | str) -> Column:
    """Date of a value that begins with a valid ``yyyy-MM-dd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PREFIX_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def iso_timestamp(c: Column | str) -> Column:
    """ISO date-time (``T`` or space, optional ``Z``) read as UTC; NULL otherwise.

    The value is re-suffixed with ``Z`` so the result does not depend on the session
    time zone.
    """
    c = _col(c)
    as_utc = F.concat(F.replace(c, F.lit("Z"), F.lit("")), F.lit("Z"))
    return F.when(c.rlike(ISO_DATETIME_PATTERN), as_utc.try_cast("timestamp"))


def ntz_as_utc(spark: SparkSession, c: Column | str) -> Column:
    """Read a zone-less timestamp as UTC wall time, giving a ``timestamp`` column."""
    c = _col(c)
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone in _UTC_NAMES:
        return c.cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c).cast("timestamp")
