"""Streaming jobs equal their batch forms over several micro-batches and a restart,
also when exact repeats are delivered again in a later batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_bag, sf_dir
from tablerules.operators import audit, changes, intervals
from tablerules.plans.catalogue import fragment_parts, purchase_rules
from tablerules.operators.quality import validate
from tablerules.sources import load
from tablerules.streaming import bookings as sb
from tablerules.streaming import changes as sc
from tablerules.streaming.sources import table_stream


def stage(df, order: str, parts: int, folder: str, table: str, start: int = 0) -> None:
    """Write ``df`` as ``parts`` files in ``order``, each a later arrival; rows sharing
    an ``order`` value land in the same file."""
    keys = df.select(order).distinct().withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    ranked = df.join(keys, order)
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"_{table}_{start + i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f),
                          os.path.join(folder, f"{table}-{start + i:03d}.parquet"))


def source(spark, folder, table):
    return table_stream(spark, folder, table, pattern=f"{table}-*.parquet", files_per_batch=1)


def test_change_streams_survive_restart_and_redelivery(spark):
    d = sf_dir("odd")
    log = load(spark, d, "service_change")
    top = log.agg(F.max("seq")).first()[0]
    half = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_apply = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_audit = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_guard = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage(log.where(F.col("seq") <= half), "seq", 3, landing, "service_change")
    sc.stream_apply_service_changes(spark, d, out_apply, source(spark, landing, "service_change"))
    sc.stream_audit_totals(spark, d, out_audit, source(spark, landing, "service_change"))
    sc.stream_limit_guard(spark, d, out_guard, source(spark, landing, "service_change"))
    # After the restart: the rest of the log, then a batch of redelivered early rows.
    stage(log.where(F.col("seq") > half), "seq", 2, landing, "service_change", start=3)
    stage(log.where(F.col("seq") <= half).limit(40), "seq", 1, landing, "service_change", start=5)
    got_apply = sc.stream_apply_service_changes(spark, d, out_apply,
                                                source(spark, landing, "service_change"))
    got_audit = sc.stream_audit_totals(spark, d, out_audit, source(spark, landing, "service_change"))
    got_guard = sc.stream_limit_guard(spark, d, out_guard, source(spark, landing, "service_change"))
    a, _ = fragment_parts(spark, d)
    assert_same_bag(got_apply.collect(), changes.apply_changes(a, log).collect(), "apply")
    assert_same_bag(got_audit.collect(), audit.audit_totals(a, log).collect(), "audit")
    want_guard = (log.where("op = 'upsert'").select("seq", "service_id", "price").distinct()
                  .select("seq", "service_id", "price",
                          (~F.coalesce(F.col("price") > 90, F.lit(False))).alias("accepted")))
    assert_same_bag(got_guard.collect(), want_guard.collect(), "guard")
    assert top is not None


def test_a_batch_writes_its_own_changes_only(spark, monkeypatch):
    d = sf_dir("odd")
    log = load(spark, d, "service_change")
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    monkeypatch.setattr(sc, "COMPACT_SHARE", 2)
    stage(log, "seq", 8, landing, "service_change")
    got = sc.stream_audit_totals(spark, d, out, source(spark, landing, "service_change"))
    a, _ = fragment_parts(spark, d)
    assert_same_bag(got.collect(), audit.audit_totals(a, log).collect())
    files = spark.read.parquet(f"{out}/changes").groupBy("batch_id").count().collect()
    assert len(files) == 8 and sum(r["count"] for r in files) <= log.count()
    assert 1 <= len(os.listdir(f"{out}/fragment_a")) < 8
    assert_same_bag(sc.latest_fragment(spark, sc.Outputs(spark, "", out), a).collect(),
                    changes.apply_changes(a, log).collect())


def test_a_batch_merges_the_fragment_once_and_keeps_its_rows_in_place(spark, monkeypatch, out_dir):
    d = sf_dir("sf0.001")
    log, (a, _) = load(spark, d, "service_change"), fragment_parts(spark, d)
    seen, totals = [], audit.audit_totals

    def watched(base, rows):
        seen.append((base.storageLevel.useMemory, rows._jdf.queryExecution().executedPlan().toString()))
        return totals(base, rows)
    monkeypatch.setattr(audit, "audit_totals", watched)
    keeper = sc._FragmentKeeper(spark, a, sc.Outputs(spark, "", out_dir), with_audit=True)
    half = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = log.where(F.col("seq") <= half)
    for batch_id, rows in enumerate([first.union(first), log.union(log), first]):
        keeper(rows, batch_id)
    got = spark.read.parquet(f"{out_dir}/audit").drop("batch_id")
    assert_same_bag(got.collect(), totals(a, log).collect())
    assert len(seen) == 2 and all(kept and "Exchange" not in plan for kept, plan in seen)


def test_booking_streams_survive_restart(spark):
    d = sf_dir("odd")
    bookings = load(spark, d, "booking")
    purchases = load(spark, d, "service_booking")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_overlap = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_valid = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mid = bookings.agg(F.percentile_approx("booking_id", 0.5)).first()[0]
    stage(bookings.where(F.col("booking_id") <= mid), "booking_id", 2, landing, "booking")
    stage(purchases, "service_booking_id", 2, landing, "service_booking")
    sb.stream_overlap_guard(spark, d, out_overlap, source(spark, landing, "booking"))
    sb.stream_validate_service_bookings(spark, d, out_valid, source(spark, landing, "service_booking"))
    stage(bookings.where(F.col("booking_id") > mid), "booking_id", 2, landing, "booking", start=2)
    stage(purchases.limit(50), "service_booking_id", 1, landing, "service_booking", start=2)
    got = sb.stream_overlap_guard(spark, d, out_overlap, source(spark, landing, "booking"))
    assert_same_bag(got.collect(), intervals.admit_intervals(bookings).collect(), "overlap")
    stays = spark.read.parquet(os.path.join(out_overlap, "admitted"))
    written = stays.select("booking_id", "batch_id").distinct().groupBy("batch_id").count().collect()
    placed = got.where("accepted").join(bookings.where("check_in is not null and check_out is not null"),
                                        "booking_id").where(got.room_id.isNotNull())
    # Every batch writes the stays that it admits itself, and no others.
    assert len(written) == 4 and sum(r["count"] for r in written) == placed.count()
    got_v = sb.stream_validate_service_bookings(spark, d, out_valid,
                                                source(spark, landing, "service_booking"))
    accepted, rejected = validate(purchases.distinct(), purchase_rules())
    assert_same_bag(got_v.collect(),
                    rejected.select("service_booking_id", "violations").collect(), "quarantine")
    kept = spark.read.parquet(os.path.join(out_valid, "accepted")).drop("batch_id")
    assert_same_bag(kept.collect(), accepted.collect(), "accepted")


def test_a_stay_over_many_months_blocks_later_batches(spark, out_dir):
    """A batch that runs twice decides the same, and months between the ends count too."""
    day = dt.date
    keeper = sb._StayKeeper(spark, sb.Outputs(spark, "", out_dir))
    first = [(1, 7, day(2023, 11, 20), day(2024, 4, 2)), (2, 7, day(2024, 5, 1), day(2024, 5, 1))]
    second = [(3, 7, day(2024, 2, 1), day(2024, 2, 3)), (4, 8, day(2024, 2, 1), day(2024, 2, 3)),
              (5, 7, day(2024, 4, 2), day(2024, 5, 3)), (6, None, day(2024, 2, 1), day(2024, 2, 3))]
    schema = "booking_id long, room_id long, check_in date, check_out date"
    for batch_id, rows in enumerate([first, second, []]):
        for _ in range(2):
            keeper(spark.createDataFrame(rows, schema), batch_id)
    decided = spark.read.parquet(f"{out_dir}/decisions")
    assert {r.booking_id: (r.accepted, r.conflict_booking_id) for r in decided.collect()} == {
        1: (True, None), 2: (True, None), 3: (False, 1), 4: (True, None), 5: (False, 2), 6: (True, None)}
