"""Declarative row rules.

A rule names a condition a row must meet. ``violation`` gives a Column that is TRUE
exactly when the row breaks the rule. Check-style rules follow SQL CHECK semantics:
a NULL outcome passes, so ``NotNull`` is the only way to demand a value. Foreign
keys need the parent table, so they first ``attach`` a flag column through a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerules.functions.expr import fails


def _all_not_null(cols: list[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


@dataclass(frozen=True)
class Rule:
    name: str

    def attach(self, df: DataFrame) -> DataFrame:
        """Add any helper columns the rule needs (joins); default: none."""
        return df

    def violation(self) -> Column:
        raise NotImplementedError

    def helper_columns(self) -> list[str]:
        return []


@dataclass(frozen=True)
class NotNull(Rule):
    column: str = ""

    def violation(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Check(Rule):
    """Row predicate; the row fails only when it is FALSE (NULL passes)."""

    predicate: Column = None

    def violation(self) -> Column:
        return fails(self.predicate)


@dataclass(frozen=True)
class OneOf(Rule):
    """Value must be exactly one of ``values`` (case and blanks count); NULL passes."""

    column: str = ""
    values: tuple = ()

    def violation(self) -> Column:
        return fails(F.col(self.column).isin(list(self.values)))


@dataclass(frozen=True)
class MaxLength(Rule):
    """Text of at most ``limit`` Unicode characters as stored; NULL passes."""

    column: str = ""
    limit: int = 0

    def violation(self) -> Column:
        return fails(F.char_length(F.col(self.column)) <= self.limit)


@dataclass(frozen=True)
class FitsDecimal(Rule):
    """A number that fits ``decimal(precision, scale)`` without overflow; NULL passes."""

    column: str = ""
    precision: int = 10
    scale: int = 2

    def violation(self) -> Column:
        c = F.col(self.column)
        return c.isNotNull() & c.try_cast(T.DecimalType(self.precision, self.scale)).isNull()


@dataclass(frozen=True)
class NotAfter(Rule):
    """A date or time no later than ``as_of``; NULL passes."""

    column: str = ""
    as_of: object = None

    def violation(self) -> Column:
        return fails(F.col(self.column) <= F.lit(self.as_of))


@dataclass(frozen=True)
class ForeignKey(Rule):
    """A non-NULL key must match a row of ``parent``.

    With ``null_fails`` a NULL key also breaks the rule. The parent keys are reduced
    to distinct values before the left join, so a repeated parent key can never
    multiply child rows; the aggregate's partitioning is reused by the join.
    """

    columns: tuple = ()
    parent: DataFrame = None
    parent_columns: tuple = ()
    null_fails: bool = False

    @property
    def _flag(self) -> str:
        return f"_fk_{self.name}"

    def attach(self, df: DataFrame) -> DataFrame:
        pcols = self.parent_columns or self.columns
        aliases = [f"_fkp_{self.name}_{i}" for i in range(len(pcols))]
        keys = (self.parent.select(*[F.col(p).alias(a) for p, a in zip(pcols, aliases)])
                .where(_all_not_null(aliases))
                .distinct()
                .withColumn(self._flag, F.lit(True)))
        cond = [df[c] == keys[a] for c, a in zip(self.columns, aliases)]
        return df.join(keys, cond, "left").drop(*aliases)

    def violation(self) -> Column:
        missing = F.col(self._flag).isNull()
        any_null = F.lit(False)
        for c in self.columns:
            any_null = any_null | F.col(c).isNull()
        if self.null_fails:
            return missing
        return missing & ~any_null

    def helper_columns(self) -> list[str]:
        return [self._flag]


@dataclass(frozen=True)
class UniqueKey(Rule):
    """No other distinct row shares the key; every row of a shared key fails.

    Counts per key come from a partial (map-side) aggregate, so a key held by many
    rows never gathers its rows in one task.
    """

    columns: tuple = ()

    @property
    def _count(self) -> str:
        return f"_uk_{self.name}"

    def attach(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(*self.columns).agg(F.count(F.lit(1)).alias(self._count))
        return df.join(counts, list(self.columns), "left")

    def violation(self) -> Column:
        return F.coalesce(F.col(self._count) > 1, F.lit(False))

    def helper_columns(self) -> list[str]:
        return [self._count]
