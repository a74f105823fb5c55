"""Rated product catalogue: fill, filter and aggregate ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values used for missing data: a missing (or NaN) rating counts as 0.0 and a
# missing main category as 'Men'.
FILL_VALUES = {"rating": 0.0, "maincateg": "Men"}

HIGH_RATING = 4.0
VALID_RATING_RANGE = (1.0, 5.0)


def fill_catalogue(catalogue: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill missing ratings and categories; NaN ratings are filled too.

    Nothing else changes: no row is dropped and text keeps its case and spaces.
    """
    return catalogue.na.fill(values or FILL_VALUES)


def high_rated_products(filled: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """Rows rated strictly above ``threshold`` (no range check)."""
    return filled.filter(F.col("rating") > threshold)


def category_ratings(filled: DataFrame) -> DataFrame:
    """Mean and total rating per main category, zeros from filling included."""
    return filled.groupBy("maincateg").agg(
        F.avg("rating").alias("avg_rating"), F.sum("rating").alias("total_rating")
    )


def valid_rating_range(
    catalogue: DataFrame, low: float = VALID_RATING_RANGE[0], high: float = VALID_RATING_RANGE[1]
) -> DataFrame:
    """Rows whose rating lies in ``[low, high]``; NULL and NaN ratings are out."""
    rating = F.col("rating")
    return catalogue.filter(rating.between(low, high) & ~F.isnan(rating))
