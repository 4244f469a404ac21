"""Horizontal fragments of one table: recombination, reconciliation, routing and
key checks across fragments.

A fragmented table is stored as one dataset with a label column (``fragment``). A
filter on the label prunes the scan; the fragments are recombined with a bag union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerules.functions.expr import mod_keep_sign, parity_fragment


def split_fragments(table: DataFrame, labels: dict[str, str],
                    label_col: str = "fragment") -> dict[str, DataFrame]:
    """``{name: rows with that label}``, each without the label column."""
    cols = [c for c in table.columns if c != label_col]
    return {name: table.where(F.col(label_col) == lab).select(*cols)
            for name, lab in labels.items()}


def recombine(fragments: list[DataFrame]) -> DataFrame:
    """Bag union of fragments by column name: every stored row survives, copies too."""
    return reduce(DataFrame.unionByName, fragments)


def reconcile_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every named input, an empty one counting 0.

    Each count is a global aggregate over its own input (one row per task through
    the shuffle); the results are unioned into one small table.
    """
    rows = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name, df in parts.items()]
    return reduce(DataFrame.unionByName, rows)


def reconcile_checksums(parts: dict[str, DataFrame], key: str, modulus: int = 97
                        ) -> DataFrame:
    """``(table_name, checksum)``: the sum of ``key mod modulus`` (sign of the dividend)
    over each input, NULL for an empty input."""
    rows = [df.agg(F.sum(mod_keep_sign(F.col(key), modulus)).cast("long").alias("checksum"))
            .select(F.lit(name).alias("table_name"), "checksum")
            for name, df in parts.items()]
    return reduce(DataFrame.unionByName, rows)


def misrouted(table: DataFrame, key: str, label_col: str = "fragment",
              odd: str = "A", even: str = "B") -> DataFrame:
    """Rows whose label differs from the parity routing rule, with the expected label."""
    expected = parity_fragment(F.col(key), odd, even)
    return (table.select(key, label_col, expected.alias("expected_fragment"))
            .where(~F.col(label_col).eqNullSafe(F.col("expected_fragment"))))


def route_by_parity(table: DataFrame, key: str, label_col: str = "fragment",
                    odd: str = "A", even: str = "B") -> DataFrame:
    """Label each row with the fragment its key routes to (odd or even key)."""
    return table.withColumn(label_col, parity_fragment(F.col(key), odd, even))


def key_conflicts(table: DataFrame, key: str, label_col: str = "fragment",
                  value_cols: list[str] | None = None) -> DataFrame:
    """Keys held by more than one row across fragments: ``(key, copies, fragments,
    conflicting)``. ``conflicting`` is TRUE when the copies differ in any value
    column, NULL equal to NULL. All of it is one partial aggregate per key: the copy
    count, the set of labels and the number of distinct value images."""
    vals = value_cols or [c for c in table.columns if c not in (key, label_col)]
    image = F.to_json(F.struct(*[F.col(c) for c in vals]))
    return (table.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_set(label_col)).alias("fragments"),
                 F.countDistinct(image).alias("_images"))
            .where(F.col("copies") > 1)
            .select(key, "copies", "fragments", (F.col("_images") > 1).alias("conflicting")))
