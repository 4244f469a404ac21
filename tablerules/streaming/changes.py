"""Streaming forms of the change-log jobs: keep fragment A current, keep its audit
trail, and mark proposed prices against the limit rule, as changes arrive.

Micro-batches must deliver the log in ``seq`` order without splitting a statement;
exact repeated rows may be delivered again in any later batch.

Fragment A is kept as a snapshot and small change files. Each batch writes one file with the
latest change of every key it touches (its ``seq`` and ``op``; a delete stays as a tombstone);
readers merge snapshot and files by the largest ``seq``. Once the files hold half as many rows
as the snapshot, a new snapshot takes them in, so a row is rewritten a few times at most, however
many batches arrive. A redelivered older change loses to the newer one already applied, and
applying a batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.operators import audit
from tablerules.operators.changes import MIN_LONG, latest_changes
from tablerules.operators.limits import flag_over_limit
from tablerules.plans import catalogue
from tablerules.plans.common import PRICE_RULE, Outputs
from tablerules.sources.schemas import AUDIT_SCHEMA, CATALOGUE_COLUMNS
from tablerules.streaming.sources import Progress, read_if_written, table_stream

_VALUES = CATALOGUE_COLUMNS[1:]
_STATE = ["service_id", "seq", "op", *_VALUES]

# Rows in change files, for each row of the snapshot, at which a new snapshot is written.
COMPACT_SHARE = 0.5


def _state_image(base: DataFrame) -> DataFrame:
    """Base rows as the oldest applied change of their key."""
    return base.select("service_id", F.lit(MIN_LONG).alias("seq"), F.lit("upsert").alias("op"),
                       *_VALUES)


def _latest(rows: DataFrame) -> DataFrame:
    """The change with the largest ``seq`` of every key."""
    return latest_changes(rows, "service_id", "seq", "op", _VALUES)


def current_table(state: DataFrame) -> DataFrame:
    """The visible table of a kept state: live rows only."""
    return state.where(F.col("op") == "upsert").select("service_id", *_VALUES)


class _FragmentKeeper:
    """``foreachBatch`` body keeping fragment A as a snapshot and change files, optionally
    with an audit trail of totals per statement."""

    def __init__(self, spark: SparkSession, base: DataFrame, out: Outputs, with_audit: bool = False):
        self.spark = spark
        self.base = base
        self.out = out
        self.with_audit = with_audit
        self.progress = Progress(spark, out.path("_progress"))

    def state(self, done) -> DataFrame:
        """The latest change of every key after the batch of the progress row ``done``."""
        version = done["version"] if done else -1
        rows = (_state_image(self.base) if version < 0 else
                self.spark.read.parquet(self.out.path(f"fragment_a/batch_id={version}")))
        files = read_if_written(self.spark, self.out.path("changes")) if done else None
        if files is None:
            return rows
        since = files.where((F.col("batch_id") > version) & (F.col("batch_id") <= done["batch_id"]))
        return _latest(rows.select(*_STATE).unionByName(since.select(*_STATE)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.progress.latest_before(batch_id)
        now = {"version": -1, "last_seq": None, "last_total": None, "pending": 0,
               "stored": None} | (prev.asDict() if prev else {}) | {"batch_id": batch_id}
        # Repeated rows change neither a total nor the latest change of a key.
        rows = batch.select(*_STATE, "changed_at")
        if now["last_seq"] is not None:
            rows = rows.where(F.col("seq") > F.lit(now["last_seq"]))
        rows = rows.cache()
        try:
            stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"),
                             F.max("seq").alias("top")).first()
            if stats["n"]:
                if self.with_audit:
                    now["last_total"] = self._audit(rows, prev, now, stats["first"], stats["top"])
                self._keep(rows, now)
                now["last_seq"] = stats["top"]
            self.progress.commit(now)
        finally:
            rows.unpersist()

    def _audit(self, rows: DataFrame, prev, now: dict, first: int, top: int):
        """Log the totals of a batch's statements; returns the last one."""
        # The audit reads the prices of the fragment twice; they are merged once.
        prices = current_table(self.state(prev)).select("service_id", "price").cache()
        try:
            trail = audit.audit_totals(prices, rows)
            if now["last_seq"] is not None:
                trail = trail.withColumn(
                    "bef_total", F.when(F.col("seq") == F.lit(first),
                                        F.lit(now["last_total"]).cast("decimal(20,2)"))
                    .otherwise(F.col("bef_total")))
            path = self.out.path(f"audit/batch_id={now['batch_id']}")
            trail.write.mode("overwrite").parquet(path)
            if now["stored"] is None:
                now["stored"] = prices.count()
        finally:
            prices.unpersist()
        return self.spark.read.parquet(path).where(F.col("seq") == F.lit(top)).first()["aft_total"]

    def _keep(self, rows: DataFrame, now: dict) -> None:
        """Write a batch's changes, and a new snapshot when enough of them have gathered."""
        path = self.out.path(f"changes/batch_id={now['batch_id']}")
        acting = rows.where(F.col("op").isin("upsert", "delete")).select(*_STATE)
        _latest(acting).select(*_STATE).write.mode("overwrite").parquet(path)
        now["pending"] = (now["pending"] or 0) + self.spark.read.parquet(path).count()
        if now["stored"] is None:
            now["stored"] = self.base.count()
        if now["pending"] > COMPACT_SHARE * now["stored"]:
            snapshot = self.out.path(f"fragment_a/batch_id={now['batch_id']}")
            self.state(now).write.mode("overwrite").parquet(snapshot)
            now |= {"version": now["batch_id"], "pending": 0,
                    "stored": self.spark.read.parquet(snapshot).count()}


def _run(spark: SparkSession, data_dir: str, out: Outputs, with_audit: bool,
         source: DataFrame | None) -> None:
    base, _ = catalogue.fragment_parts(spark, data_dir)
    stream = source if source is not None else table_stream(spark, data_dir, "service_change")
    keeper = _FragmentKeeper(spark, base, out, with_audit)
    q = (stream.writeStream.foreachBatch(keeper)
         .option("checkpointLocation", out.path("_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_fragment(spark: SparkSession, out: Outputs, base: DataFrame) -> DataFrame:
    """Fragment A as of the last committed micro-batch."""
    keeper = _FragmentKeeper(spark, base, out)
    return current_table(keeper.state(keeper.progress.latest_before(2 ** 62)))


def stream_apply_service_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """Upsert the change log into fragment A as it arrives; returns fragment A after
    every available change has been applied. Re-running with the same ``out_dir``
    resumes from its checkpoint."""
    out = Outputs(spark, "stream_apply_service_changes", out_dir)
    _run(spark, data_dir, out, False, source)
    return latest_fragment(spark, out, catalogue.fragment_parts(spark, data_dir)[0])


def stream_audit_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Keep fragment A and its price-total audit trail current as statements arrive;
    returns the audit table. Each statement is logged once, across restarts."""
    out = Outputs(spark, "stream_audit_totals", out_dir)
    _run(spark, data_dir, out, True, source)
    trail = read_if_written(spark, out.path("audit"))
    if trail is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return trail.select("seq", "bef_total", "aft_total", "changed_at", "key_col")


def stream_limit_guard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Mark each arriving proposed price accepted or rejected by the price rule.

    Decisions go to a Parquet sink, whose commit log makes each micro-batch land
    once; redelivered rows are dropped by streaming de-duplication on the whole row,
    whose state lives in the checkpoint."""
    out = Outputs(spark, "stream_limit_guard", out_dir)
    stream = source if source is not None else table_stream(spark, data_dir, "service_change")
    upserts = (stream.where(F.col("op") == "upsert").dropDuplicates()
               .select("seq", "service_id", "price"))
    decided = (flag_over_limit(upserts, catalogue.price_limits(spark), PRICE_RULE[0], "price")
               .select("seq", "service_id", "price", (F.col("alert") == 0).alias("accepted")))
    q = (decided.writeStream.format("parquet").outputMode("append")
         .option("path", out.path("decisions"))
         .option("checkpointLocation", out.path("_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out.path("decisions"))
