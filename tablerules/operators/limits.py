"""Business limits kept as data: a rules table ``(rule_key, threshold, active)``.

A proposed value is flagged when its rule is active (``'Y'``) and the value is
strictly above the threshold. A missing or inactive rule, or a NULL value or
threshold, never flags. The rule row is reduced to exactly one row by a global
aggregate before it is joined, so the broadcast side is one row by construction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.functions.expr import money_text
from tablerules.operators.changes import apply_changes
from tablerules.operators.quality import require_none

ERROR_CODE = -20001

LIMITS_SCHEMA = "rule_key string, threshold decimal(20,2), active string"


def limits_table(spark: SparkSession, rules: list[tuple[str, Decimal | None, str]]
                 ) -> DataFrame:
    """A rules table from ``(rule_key, threshold, active)`` parameters."""
    return spark.createDataFrame(rules, LIMITS_SCHEMA)


def _rule(limits: DataFrame, rule_key: str) -> DataFrame:
    return (limits.where(F.col("rule_key") == rule_key)
            .agg(F.max("threshold").alias("_threshold"), F.max("active").alias("_active")))


def flag_over_limit(df: DataFrame, limits: DataFrame, rule_key: str, value: str,
                    out: str = "alert") -> DataFrame:
    """Add ``out``: 1 when the rule is active and ``value`` exceeds its threshold, else 0.
    Also keeps the threshold in ``_threshold`` for messages; callers drop it."""
    rule = F.broadcast(_rule(limits, rule_key))
    flagged = df.crossJoin(rule)
    hit = (F.col("_active") == "Y") & (F.col(value) > F.col("_threshold"))
    return (flagged.withColumn(out, F.when(F.coalesce(hit, F.lit(False)), F.lit(1))
                               .otherwise(F.lit(0)))
            .drop("_active"))


def create_limit_function(spark: SparkSession, limits: DataFrame, rule_key: str,
                          name: str = "should_alert", view: str = "business_limits") -> None:
    """Make the rule callable as ``name(service_id, new_price)`` in the session's SQL.

    The function reads ``limits`` through the view ``view`` on every call, so a changed
    threshold or flag counts at once. Its answer is that of :func:`flag_over_limit`: 1 for
    a price over an active rule's threshold, else 0, never NULL; the service does not matter.
    Spark unfolds it into the calling statement as a one-row subquery, without Python.
    """
    limits.createOrReplaceTempView(view)
    key = rule_key.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(service_id BIGINT, new_price DECIMAL(20, 2))
        RETURNS INT
        RETURN CASE WHEN new_price > (SELECT max(threshold) FROM {view} WHERE rule_key = '{key}'
                                      HAVING max(active) = 'Y') THEN 1 ELSE 0 END""")


def split_by_limit(changes: DataFrame, limits: DataFrame, rule_key: str,
                   key: str = "service_id", seq: str = "seq", op: str = "op",
                   value: str = "price") -> tuple[DataFrame, DataFrame]:
    """Split a change log by the limit rule: ``(accepted_changes, rejected)``.

    A statement (``seq``) with an upsert over the limit is rejected whole; ``rejected``
    has one row per offending distinct upsert ``(seq, key, value, error_code,
    message)``. Deletes and no-ops are never rejected."""
    upserts = changes.where(F.col(op) == "upsert").select(seq, key, value).distinct()
    flagged = flag_over_limit(upserts, limits, rule_key, value).where(F.col("alert") == 1)
    rejected = flagged.select(
        seq, key, value, F.lit(ERROR_CODE).alias("error_code"),
        F.concat(F.lit("Service price "), money_text(F.col(value)),
                 F.lit(" exceeds maximum allowed threshold of "),
                 money_text(F.col("_threshold"))).alias("message"))
    bad_statements = flagged.select(seq).distinct()
    return changes.join(bad_statements, seq, "left_anti"), rejected


def enforce_limit(base: DataFrame, changes: DataFrame, limits: DataFrame, rule_key: str,
                  key: str = "service_id", seq: str = "seq", op: str = "op",
                  value: str = "price", columns: list[str] | None = None,
                  strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` to ``base`` while rejecting whole statements that propose a
    value over the limit. Returns ``(table_after, rejected)``; a rejected statement
    leaves its keys as earlier accepted statements left them.

    With ``strict`` the first rejected statement (by ``seq``) raises
    :class:`~tablerules.operators.quality.RuleViolation` with its error code and
    message, as a guard that refuses the write would; nothing is returned then.
    """
    accepted, rejected = split_by_limit(changes, limits, rule_key, key, seq, op, value)
    if strict:
        require_none(rejected, rule_key, [seq, key], code="error_code", message="message")
    return apply_changes(base, accepted, key, seq, op, columns), rejected
