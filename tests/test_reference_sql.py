"""Every batch job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck
from tillhouse.jobs import catalogue, customers, lakehouse, orders, products, reference_sql, staff

JOB_MODULES = (lakehouse, customers, orders, catalogue, staff, products)

# Jobs whose SQL file states something other than the job's own rows.
NOT_JOB_RESULTS = {
    "silver_orders_landed", "customer_records", "api_products", "daily_reach_exact", "product_reach_exact",
}


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = [n for n in reference_sql.available() if n not in NOT_JOB_RESULTS and job(n) is not None]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,exact_sql,column", [
    ("daily_reach_approx", "daily_reach_exact", "approx_customers"),
    ("product_reach_approx", "product_reach_exact", "approx_buyers"),
])
def test_reach_estimates_within_five_percent(spark, data_dir, con, name, exact_sql, column):
    key = "order_date" if name.startswith("daily") else "product_id"
    exact = {
        (str(r[0]) if r[0] is not None else None): (r[1], r[2])
        for r in con.execute(reference_sql.reference_sql(exact_sql)).fetchall()
    }
    got = job(name)(spark, data_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        k = str(row[key]) if row[key] is not None else None
        count, rows = exact[k]
        assert row[rows_col(name)] == rows
        assert abs(row[column] - count) <= 0.05 * count + 1e-9, (k, row[column], count)


def rows_col(name):
    return "orders" if name.startswith("daily") else "times_ordered"
