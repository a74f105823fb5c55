"""Relational jobs over the staff list and the customer file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling
from tillhouse.plans import relational
from tillhouse.sources import feeds

# Default parameters of the parameterised staff and customer queries.
DEFAULT_CITY = "Josaka"
SALARY_CONDITION = "Salary=7600"
DEFAULT_DEPARTMENT = "Operations"
STAFF_PARTITIONS = 5


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.employees(spark, data_dir)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.customer_feed(spark, data_dir)


def customers_in_city(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    return relational.customers_in_city(_customers(spark, data_dir), city)


def customer_count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customer_count_by_city(_customers(spark, data_dir))


def rename_city_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.rename_column(_customers(spark, data_dir), "city", "Town")


def project_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.project_columns(_customers(spark, data_dir), "customer_id", "first_name")


def employee_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.with_bonus(_staff(spark, data_dir))


def salary_above_threshold(
    spark: SparkSession, data_dir: str, threshold: int = relational.HIGH_SALARY
) -> DataFrame:
    return relational.salary_above(_staff(spark, data_dir), threshold)


def salary_equals_sql(spark: SparkSession, data_dir: str, condition: str = SALARY_CONDITION) -> DataFrame:
    return relational.where_sql(_staff(spark, data_dir), condition)


def salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.salary_band(_staff(spark, data_dir))


def distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.distinct_rows(_staff(spark, data_dir))


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.distinct_values(_staff(spark, data_dir), "department")


def employees_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.by_salary_desc(_staff(spark, data_dir))


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.department_payroll(_staff(spark, data_dir))


def name_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.name_self_join(_staff(spark, data_dir))


def department_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.with_department_max(_staff(spark, data_dir))


def top_salaries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return relational.top_salaries(_staff(spark, data_dir), k)


def salary_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.salary_row_number(_staff(spark, data_dir))


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.nth_highest_salary(_staff(spark, data_dir), 2)


def above_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.above_department_mean(_staff(spark, data_dir))


def department_members(
    spark: SparkSession, data_dir: str, department: str = DEFAULT_DEPARTMENT
) -> DataFrame:
    return relational.department_members(_staff(spark, data_dir), department)


def partition_sizes(spark: SparkSession, data_dir: str, partitions: int = STAFF_PARTITIONS) -> DataFrame:
    """Rows per partition when the staff list is spread over ``partitions`` partitions."""
    return profiling.partition_sizes(_staff(spark, data_dir), partitions)
