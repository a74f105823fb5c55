"""Data-quality rules ("expectations") with warn, drop and fail actions.

A rule is a name, a SQL predicate over a dataset's *output* columns and an action:

* ``warn`` -- failures are counted, the rows are kept;
* ``drop`` -- failing rows are removed (and can be routed to a quarantine);
* ``fail`` -- one failing row stops the job before anything is written.

A row passes a rule only when the predicate is TRUE; NULL counts as a failure.
Every rule is evaluated on every input row before any row is dropped, so one row
can fail several rules.  Counting is one global aggregation (partial per task,
merged once), so it scales with the input without a shuffle of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r} for rule {self.name!r}")

    def passes(self) -> Column:
        """TRUE when the row passes; a NULL predicate is a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when rows break a fail rule; nothing has been written at that point."""

    def __init__(self, dataset: str, rule: str, failed_rows: int):
        super().__init__(
            f"expectation {rule!r} on {dataset!r} failed for {failed_rows} row(s); refresh stopped"
        )
        self.dataset = dataset
        self.rule = rule
        self.failed_rows = failed_rows


def of_action(rules: Sequence[Expectation], *actions: str) -> list[Expectation]:
    return [r for r in rules if r.action in actions]


def all_pass(rules: Sequence[Expectation]) -> Column:
    """TRUE when the row passes every given rule (TRUE for no rules)."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return cond


def keep_valid(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Rows that pass every drop rule.

    Fail rules are put into the same filter through ``raise_error`` so the optimiser
    can neither prune them nor push a drop predicate below them into the scan.
    """
    drops = of_action(rules, "drop")
    fails = of_action(rules, "fail")
    cond = all_pass(drops)
    for rule in fails:
        cond = F.when(
            ~rule.passes(),
            F.raise_error(F.lit(f"expectation {rule.name!r} failed")).cast("boolean"),
        ).otherwise(cond)
    return df.filter(cond)


def rule_counts(
    df: DataFrame, dataset: str, rules: Sequence[Expectation], by: Sequence[Column] = ()
) -> DataFrame:
    """One row per rule: ``dataset, rule, action, passed, failed`` over all rows of ``df``.

    A single aggregation computes every count; the result is unpivoted with
    ``inline`` so it needs no second pass.  With ``by`` the counts are per group and
    the group columns lead each row; the aggregation is partial in every task, so
    only one row per group and task is shuffled, however many rows a group holds.
    """
    aggs = []
    for i, rule in enumerate(rules):
        ok = rule.passes()
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    totals = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    keys = [c for c in totals.columns if c not in {f"{k}{i}" for i in range(len(rules)) for k in "pf"}]
    rows = F.array(
        *[
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(rule.name).alias("rule"),
                F.lit(rule.action).alias("action"),
                F.col(f"p{i}").cast("bigint").alias("passed"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return totals.select(*keys, F.inline(rows))


def failed_rule_names(rules: Sequence[Expectation]) -> Column:
    """Array of the names of the given rules the row fails, in rule order."""
    names = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    return F.filter(names, lambda x: x.isNotNull())


def check_fail_rules(df: DataFrame, dataset: str, rules: Sequence[Expectation]) -> None:
    """Raise :class:`ExpectationFailed` if any row breaks a fail rule.

    All fail rules are counted in one job; the first failing rule is reported.
    """
    fails = of_action(rules, "fail")
    if not fails:
        return
    counts = df.agg(*[F.count_if(~r.passes()).alias(f"f{i}") for i, r in enumerate(fails)]).first()
    for i, rule in enumerate(fails):
        if counts[f"f{i}"]:
            raise ExpectationFailed(dataset, rule.name, int(counts[f"f{i}"]))
