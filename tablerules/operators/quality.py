"""Validation with quarantine, and violation counts per rule.

Rows are checked set-at-a-time against every rule at once. Each row gets the
sorted list of rules it breaks; rows with an empty list are accepted and the rest
are quarantined together with their reasons, so one bad value never hides another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerules.functions.rules import Rule


def with_violations(df: DataFrame, rules: list[Rule], column: str = "violations") -> DataFrame:
    """Add ``column``: distinct names of the rules each row breaks, sorted ascending.
    Several rules may share a name (one name covering two columns)."""
    out = df
    for r in rules:
        out = r.attach(out)
    names = F.array(*[F.when(r.violation(), F.lit(r.name)) for r in rules])
    out = out.withColumn(column, F.array_sort(F.array_distinct(F.array_compact(names))))
    helpers = [h for r in rules for h in r.helper_columns()]
    return out.drop(*helpers) if helpers else out


def validate(df: DataFrame, rules: list[Rule], column: str = "violations",
             strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(accepted, rejected)``; rejected rows carry ``column``.

    With ``strict`` any rejected row raises :class:`RuleViolation` (the first rows
    by the first column are attached), as a constraint that refuses the write would.
    """
    checked = with_violations(df, rules, column)
    accepted = checked.where(F.size(column) == 0).drop(column)
    rejected = checked.where(F.size(column) > 0)
    if strict:
        require_none(rejected, "validation", [df.columns[0]])
    return accepted, rejected


def violation_summary(df: DataFrame, rules: list[Rule], column: str = "violations"
                      ) -> DataFrame:
    """One row per rule, zero counts included: ``(rule, violations)``.

    A single aggregate computes all counts (partial per task, then merged), and the
    one-row result is unpivoted, so the plan has one shuffle of one row per task.
    """
    checked = with_violations(df, rules, column)
    counts = checked.agg(*[
        F.count_if(F.array_contains(F.col(column), r.name)).alias(f"c{i}")
        for i, r in enumerate(rules)])
    stacked = ", ".join(f"'{r.name}', c{i}" for i, r in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)")


class RuleViolation(RuntimeError):
    """Rows broke a rule in a strict run. ``rows`` holds the first few offenders
    and ``code`` the error code of the first, when the rejects carry one."""

    def __init__(self, message: str, rows: list, code: int | None = None):
        super().__init__(message)
        self.rows = rows
        self.code = code


def require_none(rejected: DataFrame, label: str, order: list[str], k: int = 5,
                 code: str | None = None, message: str | None = None) -> None:
    """Strict mode: raise :class:`RuleViolation` if ``rejected`` has any row.

    Rejections are lazy; a column that merely describes an error is pruned when no
    one reads it. This runs an action: the first ``k`` rejected rows by ``order``,
    a top-k that reads the rejects once and never collects more than ``k`` rows.
    The error carries the first row's ``code`` and ``message`` columns if named.
    """
    first = rejected.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(k).collect()
    if not first:
        return
    head = first[0]
    text = head[message] if message else f"{label}: rejected row {head.asDict()}"
    raise RuleViolation(text, first, head[code] if code else None)
