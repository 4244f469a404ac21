"""Table changes as new snapshots: inserts, defaults, keys, updates, deletes, cascades,
change-log merges and all-or-nothing batches.

Parquet tables are immutable, so every operator returns the changed table as a new
DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerules.functions.expr import is_true
from tablerules.functions.rules import Rule
from tablerules.operators.prefix import dense_position, plan_buckets, previous
from tablerules.operators.quality import with_violations
from tablerules.sources.schemas import TableSpec

MIN_LONG = -(2 ** 63)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Add rows by column name; columns the rows lack are NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True).select(*table.columns)


def with_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Shape submitted rows to ``spec``: an omitted column takes its declared default
    (NULL when it has none); a submitted column keeps its values, NULL included."""
    cols = []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def assign_keys(rows: DataFrame, existing: DataFrame, key: str, order: list[str],
                bucket: Column, out: str | None = None) -> DataFrame:
    """Give ``rows`` consecutive new keys after the largest stored ``key``.

    Rows are ranked by ``order`` (which must be a total order); the rank comes from
    per-bucket counts plus a row number inside each bucket, never one global window.
    """
    top = existing.agg(F.max(key)).first()[0]
    start = 0 if top is None else int(top)
    ranked = dense_position(rows, "_rank", order, bucket)
    # Keys are 64-bit whatever the size of the largest stored one.
    new_key = F.lit(start).cast("long") + F.col("_rank").cast("long")
    return ranked.withColumn(out or key, new_key).drop("_rank")


def insert_ignore(table: DataFrame, rows: DataFrame, key: list[str],
                  order: list[str]) -> DataFrame:
    """Insert rows whose key is not taken; among rows sharing a new key the first in
    ``order`` wins. The first row per key comes from a partial aggregate."""
    others = [c for c in table.columns if c not in key]
    first = (rows.groupBy(*key)
             .agg(F.min_by(F.struct(*[F.col(c) for c in others]),
                           F.struct(*[F.col(c) for c in order])).alias("_r"))
             .select(*key, "_r.*"))
    new = first.join(table.select(*key), key, "left_anti")
    return table.unionByName(new.select(*table.columns))


def update_where(table: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns to new values (which may use old ones) on rows where ``where`` is TRUE."""
    hit = is_true(where)
    return table.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in table.columns])


def update_from(table: DataFrame, source: DataFrame, table_key: str, source_key: str,
                source_where: Column, where: Column,
                assignments: dict[str, Column]) -> DataFrame:
    """Update rows of ``table`` that match some ``source`` row meeting ``source_where``.

    The matching keys are reduced to distinct values first, so a row matched by
    several source rows is changed once and never duplicated.
    """
    hits = (source.where(is_true(source_where)).select(F.col(source_key).alias("_hit_key"))
            .where(F.col("_hit_key").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    joined = table.join(hits, table[table_key] == hits["_hit_key"], "left")
    updated = update_where(joined, F.col("_hit") & where, assignments)
    return updated.select(*table.columns)


def delete_where(table: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is TRUE; NULL keeps the row."""
    return table.where(~is_true(where))


def delete_cascade(parent: DataFrame, key: str, where: Column,
                   children: dict[str, tuple[DataFrame, str]]
                   ) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete parent rows and every child row referring to them.

    Returns ``(parent_after, {child: child_after}, doomed_keys)``. Child rows whose
    reference matches no deleted parent stay, including dangling ones.
    """
    doomed = parent.where(is_true(where)).select(F.col(key).alias("_gone")).distinct()
    parent_after = parent.join(doomed, parent[key] == doomed["_gone"], "left_anti")
    after = {name: df.join(doomed, df[fk] == doomed["_gone"], "left_anti")
             for name, (df, fk) in children.items()}
    return parent_after, after, doomed


def blocked_deletes(parent: DataFrame, key: str, where: Column,
                    children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Parents asked for deletion that child rows still refer to (restrict rule).

    One row per blocked parent key with a ``<child>_refs`` count per child table.
    Reference counts are partial aggregates per key, joined to the doomed keys.
    """
    doomed = parent.where(is_true(where)).select(F.col(key)).distinct()
    out = doomed
    ref_cols = []
    for name, (df, fk) in children.items():
        col = f"{name}_refs"
        counts = (df.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(key))
                  .agg(F.count(F.lit(1)).alias(col)))
        out = out.join(counts, key, "left")
        ref_cols.append(col)
    out = out.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ref_cols])
    any_ref = F.lit(False)
    for c in ref_cols:
        any_ref = any_ref | (F.col(c) > 0)
    return out.where(any_ref)


def judge_inserts(stored: DataFrame, inserts: DataFrame, rules: list[Rule], key: str, seq: str,
                  key_rule: str = "key_new", column: str = "failed_rules") -> DataFrame:
    """Plain inserts judged one at a time in ``seq`` order: ``inserts`` with the sorted names
    of the rules each breaks in ``column``.

    ``key_rule`` is broken when a stored row or an earlier accepted insert has the key; a
    NULL key passes it. An insert takes its key only if it breaks no rule, so the first
    sound one of a key not yet stored decides, which a partial aggregate finds.
    """
    checked = with_violations(inserts, rules, column)
    sound = checked.where(F.size(column) == 0).select(key, F.col(seq).alias("_taken_at"))
    taken = (stored.select(key, F.lit(MIN_LONG).alias("_taken_at")).unionByName(sound)
             .where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_taken_at").alias("_taken_at")))
    late = F.coalesce(F.col("_taken_at") < F.col(seq), F.lit(False))
    return (checked.join(taken, key, "left")
            .withColumn(column, F.when(late, F.array_sort(F.array_append(column, F.lit(key_rule))))
                        .otherwise(F.col(column)))
            .select(*inserts.columns, column))


def latest_changes(changes: DataFrame, key: str, seq: str, op: str,
                   columns: list[str]) -> DataFrame:
    """The change with the largest ``seq`` per key: ``(key, seq, op, columns...)``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key before
    the shuffle, so a key changed in a third of all rows costs no more than any
    other. Exact repeated rows give the same winner, so they need no removal.
    """
    payload = F.struct(F.col(seq).alias(seq), F.col(op).alias(op),
                       *[F.col(c).alias(c) for c in columns])
    return (changes.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(payload, F.col(seq)).alias("_r"))
            .select(key, "_r.*"))


def apply_changes(base: DataFrame, changes: DataFrame, key: str = "service_id",
                  seq: str = "seq", op: str = "op",
                  columns: list[str] | None = None) -> DataFrame:
    """Merge an ordered change log into ``base``; the largest ``seq`` per key decides.

    ``upsert`` sets the row image (inserting the key if absent), ``delete`` removes
    it (nothing when absent), and any other op (``noop``) changes nothing. Base rows
    enter as the oldest image of their key, so one aggregate does the whole merge.
    """
    cols = columns or [c for c in base.columns if c != key]
    acting = changes.where(F.col(op).isin("upsert", "delete")).select(key, seq, op, *cols)
    base_img = base.select(key, F.lit(MIN_LONG).alias(seq), F.lit("upsert").alias(op), *cols)
    latest = latest_changes(base_img.unionByName(acting), key, seq, op, cols)
    return latest.where(F.col(op) == "upsert").select(key, *cols)


def value_changes(base: DataFrame, changes: DataFrame, key: str = "service_id",
                  seq: str = "seq", op: str = "op", measure: str = "price",
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Every upsert and delete of an ordered change log with the value its key held
    just before and just after it: ``(seq, key, op, <measure>_before, <measure>_after)``.

    The value before the first change of a key is its ``base`` value (NULL when the
    key is not in ``base``); a delete leaves NULL after it. Exact repeated changes
    count once, and statements that touch no key are not listed. The previous value
    per key comes from a scan in ``seq`` ranges when one key holds more rows than a
    task should (see ``operators.prefix``), so a hot key is split, not gathered.
    """
    acting = (changes.where(F.col(op).isin("upsert", "delete") & F.col(key).isNotNull())
              .select(key, seq, op, F.when(F.col(op) == "upsert", F.col(measure)).alias("_v"))
              .distinct())
    opening = base.select(key, F.lit(MIN_LONG).alias(seq), F.lit(None).cast("string").alias(op),
                          F.col(measure).alias("_v"))
    bucket = plan_buckets(acting, [key], seq, rows_per_bucket=rows_per_bucket)
    if bucket is not None:
        bucket = F.when(F.col(seq) == F.lit(MIN_LONG), F.lit(-1)).otherwise(bucket)
    versions = previous(opening.unionByName(acting), F.col("_v"), "_prior", [seq], bucket,
                        [key])
    return (versions.where(F.col(seq) != F.lit(MIN_LONG))
            .select(seq, key, op, F.col("_prior").alias(f"{measure}_before"),
                    F.col("_v").alias(f"{measure}_after")))


def admit_batches(rows: DataFrame, rules: list[Rule], batch: str,
                  row_columns: list[str] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing admission: a batch (transaction) is admitted only if none of its
    rows breaks a rule. Returns ``(admitted_rows, batch_verdicts)`` where each verdict
    row is ``(batch, accepted, row_count, failed_rules)``; ``row_count`` counts
    distinct rows and ``failed_rules`` the distinct broken rule names, sorted. Rows
    without a batch id form one batch.
    """
    cols = row_columns or rows.columns
    distinct_rows = rows.select(*cols).distinct()
    checked = with_violations(distinct_rows, rules, "_v")
    per_rule = (checked.select(batch, F.explode("_v").alias("_rule"))
                .distinct()
                .groupBy(batch).agg(F.array_sort(F.collect_list("_rule")).alias("failed_rules")))
    counts = distinct_rows.groupBy(batch).agg(F.count(F.lit(1)).alias("row_count"))
    per_rule = per_rule.withColumnRenamed(batch, "_batch")
    verdicts = (counts.join(per_rule, F.col(batch).eqNullSafe(F.col("_batch")), "left")
                .select(batch,
                        F.col("failed_rules").isNull().alias("accepted"),
                        F.col("row_count"),
                        F.coalesce(F.col("failed_rules"),
                                   F.array().cast("array<string>")).alias("failed_rules")))
    good = verdicts.where("accepted").select(F.col(batch).alias("_batch"))
    admitted = distinct_rows.join(good, F.col(batch).eqNullSafe(F.col("_batch")), "left_semi")
    return admitted, verdicts
