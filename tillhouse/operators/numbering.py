"""Row numbers within groups that stay balanced when one group holds most rows.

``row_number()`` over ``Window.partitionBy(keys)`` sends every row of a group to one
task.  :func:`number_within` numbers the rows of each group and first order value by
themselves, and adds the group's rows with earlier values, counted by a partial
aggregation.  Only rows that share both the keys and that value meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame, keys: Sequence[str], first: str, order: Sequence[Column], name: str = "row_number"
) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... within each group of ``keys`` in ``order``.

    ``first`` is the column that ``order`` sorts by first.  Rows equal in keys and order
    get numbers in the order of a hash of the whole row.  NULL keys form one group, as
    in ``Window.partitionBy``.
    """
    parts = [*keys, first]
    earlier = Window.partitionBy(*keys).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select(*[F.col(c).alias(f"_part{i}") for i, c in enumerate(parts)], "_before")
    )
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    numbered = df.withColumn("_number", F.row_number().over(Window.partitionBy(*parts).orderBy(*order[1:], tie)))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_part{i}")) for i, c in enumerate(parts)])
    total = (F.col("_number") + F.col("_before")).cast("int")
    return numbered.join(before, same).select(*df.columns, total.alias(name))
