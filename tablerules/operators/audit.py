"""Audit trail of a table total across an ordered change log.

Replaying every statement and re-summing the table after each one costs
O(statements x rows). Instead each change contributes a delta: its new value minus
the value its key held before (found per key, in ``seq`` order). Summing the deltas
per statement and taking a running sum over statements gives every total after one
pass. Per-key and global orders too large for one task are scanned in ``seq``
ranges (see ``operators.prefix``), so neither a hot key nor the global order lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerules.functions.expr import is_true
from tablerules.operators.changes import MIN_LONG
from tablerules.operators.prefix import plan_buckets, previous, running
from tablerules.session import run_dir
from tablerules.sources.tables import write_and_reload

TOTAL = "decimal(20,2)"

# The label every audit row carries in ``key_col``.
LABEL = "SERVICE_TOTAL"


def audit_totals(base: DataFrame, changes: DataFrame, key: str = "service_id",
                 seq: str = "seq", op: str = "op", measure: str = "price",
                 changed_at: str = "changed_at", label: str = LABEL,
                 before: str = "previous", rows_per_bucket: int | None = None) -> DataFrame:
    """One audit row per distinct statement ``seq``, no-op statements included:
    ``(seq, bef_total, aft_total, changed_at, key_col)``.

    ``aft_total`` is the sum of non-NULL ``measure`` after the statement, NULL when no
    value remains. ``before="previous"`` makes ``bef_total`` the previous statement's
    ``aft_total`` (0 for the first); ``before="high_water"`` makes it the largest
    earlier ``aft_total`` (0 when none), as a trigger reading ``MAX(aft_total)`` does.
    ``before="stored"`` is ``"previous"`` for a trail that goes on: the first statement's
    ``bef_total`` is the total of ``base``.
    Exact repeated change rows count once.
    """
    log = changes.select(seq, op, changed_at, key, measure)
    opening_total, opening_count, first_seq, log_rows = (
        base.agg(F.sum(measure), F.count(measure))
        .crossJoin(log.agg(F.min(seq), F.count(F.lit(1)))).first())
    opening_total = opening_total if opening_total is not None else 0

    # A repeated change finds its own value before it, so it adds nothing and can stay.
    acts = F.col(op).isin("upsert", "delete") & F.col(key).isNotNull()
    acting = log.where(acts).select(
        key, seq, changed_at, F.when(F.col(op) == "upsert", F.col(measure)).alias("_v"))
    opening = base.select(key, F.lit(MIN_LONG).alias(seq), F.col(measure).alias("_v"))

    seq_bucket = plan_buckets(log, None, seq, rows_per_bucket=rows_per_bucket, most=log_rows)
    # No key has more changes than the log has rows.
    key_bucket = None if seq_bucket is None else plan_buckets(acting, [key], seq,
                                                              rows_per_bucket=rows_per_bucket)
    if key_bucket is not None:
        key_bucket = F.when(F.col(seq) == F.lit(MIN_LONG), F.lit(-1)).otherwise(key_bucket)
    versions = previous(opening.unionByName(acting, allowMissingColumns=True), F.col("_v"), "_prev",
                        [seq], key_bucket, [key])
    counted = F.col(seq) != F.lit(MIN_LONG)
    deltas = versions.where(counted).select(
        seq, changed_at,
        (F.coalesce("_v", F.lit(0)) - F.coalesce("_prev", F.lit(0))).alias("_d"),
        (F.col("_v").isNotNull().cast("int") - F.col("_prev").isNotNull().cast("int")).alias("_dn"))
    idle = log.where(~is_true(acts & counted)).select(
        seq, changed_at, F.lit(0).alias("_d"), F.lit(0).alias("_dn"))
    per_stmt = (deltas.unionByName(idle).groupBy(seq)
                .agg(F.min(changed_at).alias(changed_at), F.sum("_d").alias("_d"),
                     F.sum("_dn").alias("_dn")))

    if seq_bucket is not None:
        # Scans in ranges read their rows several times, so the statements are worked out once.
        spark = per_stmt.sparkSession
        per_stmt = write_and_reload(spark, per_stmt.withColumn("_range", seq_bucket),
                                    run_dir(spark, "audit_totals"))
        seq_bucket = "_range"
    per_stmt = running(per_stmt, [F.col("_d"), F.col("_dn")], "sum", ["_run_d", "_run_n"], [seq],
                       seq_bucket)
    total = F.lit(opening_total).cast(TOTAL)
    aft = F.when(F.lit(opening_count) + F.col("_run_n") > 0,
                 (total + F.col("_run_d")).cast(TOTAL))
    prev_aft = F.when(F.lit(opening_count) + F.col("_run_n") - F.col("_dn") > 0,
                      (total + F.col("_run_d") - F.col("_d")).cast(TOTAL))
    per_stmt = per_stmt.withColumn("aft_total", aft).withColumn("_prev_aft", prev_aft)

    if before == "stored":
        per_stmt = per_stmt.withColumn("bef_total", F.col("_prev_aft"))
    elif before == "previous":
        bef = F.when(F.col(seq) == F.lit(first_seq), F.lit(0).cast(TOTAL)).otherwise(
            F.col("_prev_aft"))
        per_stmt = per_stmt.withColumn("bef_total", bef.cast(TOTAL))
    elif before == "high_water":
        per_stmt = running(per_stmt, F.col("aft_total"), "max", "_hw", [seq], seq_bucket,
                           inclusive=False)
        per_stmt = per_stmt.withColumn("bef_total",
                                       F.coalesce(F.col("_hw"), F.lit(0)).cast(TOTAL))
    else:
        raise ValueError(f"before must be 'previous', 'stored' or 'high_water', not {before!r}")
    return per_stmt.select(F.col(seq).cast("long").alias("seq"), "bef_total", "aft_total",
                           F.col(changed_at).alias("changed_at"),
                           F.lit(label).alias("key_col"))


def totals_per_batch(trail: DataFrame, changes: DataFrame, batch: str = "txn_id",
                     seq: str = "seq") -> DataFrame:
    """Roll a per-statement trail up to one row per batch of statements:
    ``(batch, first_seq, last_seq, statements, bef_total, aft_total, changed_at)``.

    ``bef_total`` is the before-total of the batch's first statement and
    ``aft_total`` and ``changed_at`` belong to its last one, so a batch run without
    interleaving moves the total from ``bef_total`` to ``aft_total``. Statements
    without a trail row (never applied) are not counted; a batch with none is absent.
    The batch of each statement comes from the change rows, and a statement listed
    under two batches counts in both. The roll-up is a partial aggregate of
    ``min_by``/``max_by`` per batch, so a batch of many statements is no hot group.
    """
    stmt_batch = changes.select(batch, seq).distinct()
    return (trail.join(stmt_batch, seq)
            .groupBy(batch)
            .agg(F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"),
                 F.count(F.lit(1)).alias("statements"),
                 F.min_by("bef_total", F.col(seq)).alias("bef_total"),
                 F.max_by("aft_total", F.col(seq)).alias("aft_total"),
                 F.max_by("changed_at", F.col(seq)).alias("changed_at")))


def latest_row(df: DataFrame, order: list[str], k: int = 1) -> DataFrame:
    """The ``k`` newest rows by ``order`` (descending, NULLs first): a top-k, planned
    as a per-task top-k and one merge, never a full sort."""
    return df.orderBy(*[F.col(c).desc_nulls_first() for c in order]).limit(k)
