"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ("order_feed", "customer_feed", "rated_catalogue", "employees", "api_pages", "audit_entries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def canon(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, places) for v in value)
    return value


def rows_of(records, places: int = 6) -> list[tuple]:
    out = [tuple(canon(v, places) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns: list[str], places: int = 6) -> list[tuple]:
    lookup = {c.lower(): c for c in df.columns}
    return rows_of(df.select(*[lookup[c.lower()] for c in columns]).collect(), places)


def sql_rows(con, sql: str, skip: frozenset[str], places: int = 6) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    keep = [i for i, c in enumerate(columns) if c not in skip]
    records = [tuple(r[i] for i in keep) for r in result.fetchall()]
    return [columns[i] for i in keep], rows_of(records, places)


def first_difference(left: list[tuple], right: list[tuple]) -> str:
    lset, rset = {}, {}
    for r in left:
        lset[r] = lset.get(r, 0) + 1
    for r in right:
        rset[r] = rset.get(r, 0) + 1
    only_l = [r for r in lset if lset[r] != rset.get(r, 0)][:3]
    only_r = [r for r in rset if rset[r] != lset.get(r, 0)][:3]
    return f"spark-only {only_l}\nsql-only {only_r}"
