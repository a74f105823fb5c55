"""Reference SQL of the jobs, for checking them against an independent SQL engine.

Each ``sql/<job>.sql`` file states what the job of the same name returns, in plain
SQL over the input tables (``order_feed``, ``customer_feed``, ``rated_catalogue``,
``employees``, ``api_pages``, ``audit_entries``).  A file may refer to shared
intermediate results (``silver_orders``, ``gold_customer_360`` ...); those are
defined by their own files and added as common table expressions.  Clock columns
(``_ingested_at``, ``_processed_at``, ``_refreshed_at``, ``measured_at``) are left out.
The SQL is written for DuckDB.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared intermediate results, each defined by its own file, in dependency order.
SHARED = (
    "silver_orders",
    "silver_customers",
    "orders_enriched",
    "gold_daily_sales",
    "gold_customer_360",
    "gold_product_performance",
    "customer_latest_snapshot",
    "customer_360_latest",
    "customer_records",
    "customer_scd2_history",
    "api_products",
    "order_latest_state",
)

# Columns whose values come from the clock and cannot be compared.
CLOCK_COLUMNS = frozenset({"_ingested_at", "_processed_at", "_refreshed_at", "measured_at"})


@cache
def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _mentions(text: str, name: str) -> bool:
    return re.search(rf"(?<![\w']){re.escape(name)}(?![\w'])", text) is not None


def _needed(body: str, name: str | None = None) -> list[str]:
    seen: set[str] = set()
    stack = [body]
    while stack:
        text = stack.pop()
        for shared in SHARED:
            if shared != name and shared not in seen and _mentions(text, shared):
                seen.add(shared)
                stack.append(load(shared))
    return [s for s in SHARED if s in seen]


def with_shared(body: str, name: str | None = None) -> str:
    """``body`` made self-contained: the shared results it mentions become CTEs."""
    body = body.strip().rstrip(";")
    needed = _needed(body, name)
    if not needed:
        return body
    ctes = ",\n".join(f"{s} AS (\n{load(s).strip().rstrip(';')}\n)" for s in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its shared results as CTEs."""
    return with_shared(load(name), name)
