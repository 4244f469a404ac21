"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(pred: Column) -> Column:
    """A WHERE-style test: only TRUE matches; NULL counts as not matching."""
    return F.coalesce(pred, F.lit(False))


def fails(check: Column) -> Column:
    """A CHECK-style test: the row fails only when the check is FALSE; NULL passes."""
    return ~F.coalesce(check, F.lit(True))


def mod_keep_sign(value: Column, modulus: int) -> Column:
    """Remainder with the sign of the dividend (``-5 mod 97 = -5``), as SQL MOD."""
    return value % F.lit(modulus)


def parity_fragment(key: Column, odd: str = "A", even: str = "B") -> Column:
    """Routing rule of the catalogue: odd keys to ``odd``, even keys to ``even``."""
    return F.when(F.abs(key) % 2 == 1, F.lit(odd)).when(key.isNotNull(), F.lit(even))


def node_type(depth: Column) -> Column:
    """Label of a hierarchy node from its depth below the root."""
    return (F.when(depth == 0, F.lit("ROOT"))
            .when(depth == 1, F.lit("CATEGORY"))
            .otherwise(F.lit("SERVICE")))


def days_before(ts: Column, days: int | Column) -> Column:
    """The point in time ``days`` whole days before ``ts``, keeping its time of day
    (``date_sub`` would drop it)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return ts - F.make_dt_interval(days=n)


def money_text(value: Column) -> Column:
    """Money as text with exactly two decimals and no grouping (``95.00``)."""
    return value.cast("decimal(38,2)").cast("string")
