"""Column expressions shared by the plans.

All of them are built from Spark built-in functions, so they stay inside
whole-stage code generation.
"""

from tillhouse.functions.parsing import (
    iso_date,
    iso_date_prefix,
    iso_timestamp,
    lenient_decimal,
    lenient_int,
    ntz_as_utc,
)
from tillhouse.functions.text import lower_trimmed, title_words, trimmed, upper_trimmed

__all__ = [
    "iso_date",
    "iso_date_prefix",
    "iso_timestamp",
    "lenient_decimal",
    "lenient_int",
    "ntz_as_utc",
    "lower_trimmed",
    "title_words",
    "trimmed",
    "upper_trimmed",
]
