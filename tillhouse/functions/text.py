"""Text cleaning for names, e-mail addresses and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Remove outer spaces (tabs and other blanks are kept)."""
    return F.trim(_col(c))


def title_words(c: Column | str) -> Column:
    """Trim, then capitalise each space-separated word and lower-case the rest.

    Hyphens and apostrophes do not start a word: ``jean-LUC`` becomes ``Jean-luc``.
    """
    return F.initcap(F.trim(_col(c)))


def lower_trimmed(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def upper_trimmed(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))
