"""Relational queries over the staff list and the customer file.

Per-department figures that are attached back to rows (maximum, mean) are computed
as a partial aggregation plus a join instead of a window over the department: the
aggregate side has one row per department and is broadcast when small, so a
department holding a large share of the staff never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.numbering import number_within

# Salary above which an employee is labelled High (equal is Low).
HIGH_SALARY = 7500
BONUS_RATE = 0.1


# -- customer file -------------------------------------------------------------------

def customers_in_city(customers: DataFrame, city: str) -> DataFrame:
    """Rows whose city equals ``city`` exactly."""
    return customers.filter(F.col("city") == F.lit(city))


def customer_count_by_city(customers: DataFrame) -> DataFrame:
    """Rows with a customer id per exact city value, sorted by city (NULL first)."""
    return (
        customers.groupBy("city")
        .agg(F.count("customer_id").alias("customer_count"))
        .orderBy(F.col("city").asc_nulls_first())
    )


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; an unknown name leaves the frame as it is."""
    return df.withColumnsRenamed({old: new})


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns)


# -- staff list ----------------------------------------------------------------------

def with_bonus(staff: DataFrame, rate: float = BONUS_RATE) -> DataFrame:
    return staff.withColumn("Bonus", F.col("salary") * F.lit(rate))


def salary_above(staff: DataFrame, threshold: int = HIGH_SALARY) -> DataFrame:
    return staff.filter(F.col("salary") > threshold)


def where_sql(df: DataFrame, condition: str) -> DataFrame:
    """Filter by a SQL condition (column names are case-insensitive)."""
    return df.filter(condition)


def salary_band(staff: DataFrame, threshold: int = HIGH_SALARY) -> DataFrame:
    return staff.withColumn(
        "Category", F.when(F.col("salary") > threshold, F.lit("High")).otherwise(F.lit("Low"))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def by_salary_desc(staff: DataFrame) -> DataFrame:
    return staff.orderBy(F.col("salary").desc_nulls_last())


def department_payroll(staff: DataFrame) -> DataFrame:
    return (
        staff.groupBy("department")
        .agg(F.sum("salary").alias("Total"))
        .orderBy(F.col("Total").desc_nulls_last())
    )


def name_self_join(staff: DataFrame) -> DataFrame:
    """Each (name, salary) row paired with the department of every row of the same name.

    A name on k rows yields k * k rows by definition; adaptive execution splits the
    join of a name with many rows.
    """
    left = staff.select(F.col("name").alias("a_name"), "salary")
    right = staff.select(F.col("name").alias("b_name"), "department")
    return left.join(right, F.col("a_name") == F.col("b_name"), "inner")


def _per_department(staff: DataFrame, measure, name: str) -> DataFrame:
    return staff.groupBy(F.col("department").alias("_dept")).agg(measure.alias(name))


def with_department_max(staff: DataFrame) -> DataFrame:
    """Every row plus the highest salary of its department (NULL department is a group)."""
    maxima = _per_department(staff, F.max("salary"), "max_salary")
    return staff.join(maxima, staff["department"].eqNullSafe(maxima["_dept"]), "left").select(
        "name", "salary", "department", "max_salary"
    )


def above_department_mean(staff: DataFrame) -> DataFrame:
    """Rows paid strictly more than the mean salary of their (non-NULL) department."""
    means = _per_department(staff.filter(F.col("department").isNotNull()), F.avg("salary"), "avg_salary")
    return (
        staff.join(means, staff["department"] == means["_dept"], "inner")
        .filter(F.col("salary") > F.col("avg_salary"))
        .select("department", "name", "salary", "avg_salary")
    )


def top_salaries(staff: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-paid rows with their position (top-k, no full sort)."""
    order = [
        F.col("salary").desc_nulls_last(),
        F.col("name").asc(),
        F.col("department").asc_nulls_last(),
    ]
    top = staff.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "name", "salary", "department"
    )


def salary_row_number(staff: DataFrame) -> DataFrame:
    """Number rows within each department by ascending salary (NULL first), then name.

    Numbered by :func:`number_within`, so one department holding most of the staff
    is still spread over many tasks.
    """
    order = [F.col("salary").asc_nulls_first(), F.col("name").asc()]
    return number_within(staff, ["department"], "salary", order, name="row_number")


def nth_highest_salary(staff: DataFrame, n: int = 2) -> DataFrame:
    """Rows holding salary rank ``n`` in their department (ranks have gaps).

    The equality filter on ``rank`` lets Spark cut every department to its top ``n``
    rows (ties kept) in each task before the shuffle.
    """
    w = Window.partitionBy("department").orderBy(F.col("salary").desc_nulls_last())
    return staff.withColumn("rank", F.rank().over(w)).filter(F.col("rank") == n)


def department_members(staff: DataFrame, department: str) -> DataFrame:
    return staff.filter(F.col("department") == F.lit(department))
