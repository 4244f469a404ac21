"""Tables stored as folders, rows without keys or dates, repeated ids and deep graphs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, sf_dir
from tablerules.functions.rules import Check
from tablerules.operators import graph, prefix
from tablerules.operators.changes import admit_batches
from tablerules.operators.intervals import admit_intervals, guard_updates
from tablerules.plans import catalogue, stays
from tablerules.sources import load
from tablerules.streaming import bookings as sb
from tablerules.streaming import changes as sc
from tablerules.streaming.sources import table_stream

D = dt.date


@pytest.fixture(scope="module")
def folder_tables(spark):
    """The small tables again, each as a folder of several part files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("service", "service_change", "service_booking", "booking"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(
            f"{out}/{table}.parquet")
    return out


def test_streams_read_folders_of_part_files(spark, folder_tables):
    d = folder_tables
    for stream, batch in ((sc.stream_apply_service_changes, catalogue.apply_service_changes),
                          (sb.stream_validate_service_bookings, catalogue.validate_service_bookings),
                          (sb.stream_overlap_guard, stays.admit_bookings_no_overlap)):
        got, want = stream(spark, d), batch(spark, d)
        assert want.count() > 0
        assert_same_bag(got.select(*want.columns).collect(), want.collect(), stream.__name__)


def test_a_missing_table_is_an_error(spark, folder_tables):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table_stream(spark, folder_tables, "guest")


def test_requests_without_room_or_date_are_accepted(spark):
    rows = [(1, 7, D(2024, 1, 1), D(2024, 1, 5)), (2, None, D(2024, 1, 1), D(2024, 1, 5)),
            (3, None, D(2024, 1, 1), D(2024, 1, 5)), (4, 7, None, D(2024, 1, 5)),
            (5, 7, D(2024, 1, 2), None), (6, 7, D(2024, 1, 4), D(2024, 1, 6))]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    got = {r.booking_id: r.accepted for r in admit_intervals(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False}
    decisions, after = guard_updates(df, F.col("booking_id") < 6, F.lit(D(2024, 1, 9)))
    assert {r.booking_id: r.accepted for r in decisions.collect()} == {
        1: False, 2: True, 3: True, 4: True, 5: False}
    assert after.count() == 6


def test_rows_without_batch_id_are_judged_together(spark):
    df = spark.createDataFrame([(None, 1), (None, -1), (1, 2)], "txn long, price int")
    admitted, verdicts = admit_batches(df, [Check("positive", F.col("price") > 0)], "txn")
    assert {r.txn: r.accepted for r in verdicts.collect()} == {None: False, 1: True}
    assert [tuple(r) for r in admitted.collect()] == [(1, 2)]


def test_ranges_number_rows_without_order_value(spark):
    df = spark.createDataFrame([(i if i % 4 else None, i) for i in range(40)], "a long, b long")
    bucket = prefix.range_bucket(df, "a", 5)
    split = prefix.dense_position(df, "n", ["a", "b"], bucket).collect()
    whole = prefix.dense_position(df, "n", ["a", "b"], None).collect()
    assert_same_bag(split, whole)
    split = prefix.running(df, F.col("b"), "sum", "n", ["b"], prefix.range_bucket(df, "b", 5), ["a"])
    assert_same_bag(split.collect(), prefix.running(df, F.col("b"), "sum", "n", ["b"], None, ["a"]).collect())


def test_copies_that_differ_by_a_microsecond(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = load(spark, sf_dir("sf0.001"), "service_booking").limit(1)
    later = rows.withColumn("booking_date", F.col("booking_date") + F.expr("interval 1 microsecond"))
    same = rows.withColumn("service_booking_id", F.lit(-1).cast("long"))
    rows.union(later).union(same).union(same).write.parquet(f"{out}/service_booking.parquet")
    got = {r.service_booking_id < 0: r.identical
           for r in catalogue.duplicate_service_booking_keys(spark, out).collect()}
    assert got == {True: True, False: False}


def test_walks_end_on_a_cycle_no_root_reaches(spark):
    edges = [(None, 1), *[(i, i + 1) for i in range(1, 9)], *[(50 + i, 50 + (i + 1) % 7) for i in range(7)]]
    df = spark.createDataFrame(edges, "parent_id long, child_id long")
    assert graph.expand_hierarchy(df).agg(F.max("depth")).first()[0] == 8
    found = {(r.node_id, r.problem) for r in graph.hierarchy_problems(df).collect()}
    assert found == {(50 + i, p) for i in range(7) for p in ("cycle", "unreachable")}


def test_cycles_that_share_nodes_or_are_linked(spark):
    """Made-up edges: two cycles through node 3, one that they lead to, a node that points to
    itself, and a chain between the cycles that is on none."""
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 3), (4, 20), (20, 21), (21, 10), (10, 11), (11, 12),
             (12, 10), (9, 9), (9, 8), (30, 1), (12, 40)]
    df = spark.createDataFrame(edges, "parent_id long, child_id long")
    found = {r.node_id for r in graph.hierarchy_problems(df).where("problem = 'cycle'").collect()}
    assert found == {1, 2, 3, 4, 9, 10, 11, 12}
