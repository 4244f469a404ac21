"""Interval jobs against plain one-by-one replays written for the test."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tablerules.operators import intervals, prefix
from tablerules.plans import stays
from tablerules.sources import load


def overlaps(a_in, a_out, b_in, b_out) -> bool:
    return a_in < b_out and a_out > b_in


def replay_admission(rows, stored=()):
    """First come, first served over (id, room, check_in, check_out) tuples."""
    accepted = {}
    for r in stored:
        accepted.setdefault(r[1], []).append(r)
    out = {}
    for bid, room, ci, co in sorted(rows):
        hits = [a[0] for a in accepted.get(room, []) if overlaps(ci, co, a[2], a[3])]
        if hits:
            out[bid] = (room, False, min(hits))
        else:
            out[bid] = (room, True, None)
            accepted.setdefault(room, []).append((bid, room, ci, co))
    return out


def replay_updates(rows, wants):
    """Apply end changes in id order, each checked against the other stays as they stand."""
    cur = {r[0]: list(r) for r in rows}
    by_room = {}
    for r in rows:
        by_room.setdefault(r[1], []).append(r[0])
    out = {}
    for bid in sorted(wants):
        _, room, ci, co = cur[bid]
        new = wants[bid]
        hit = any(overlaps(ci, new, cur[o][2], cur[o][3]) for o in by_room[room] if o != bid)
        if not hit:
            cur[bid][3] = new
        out[bid] = (not hit, cur[bid][3])
    return out


def tuples(df):
    return [(r.booking_id, r.room_id, r.check_in, r.check_out)
            for r in df.select("booking_id", "room_id", "check_in", "check_out").collect()]


def as_dict(df):
    return {r.booking_id: (r.room_id, r.accepted, r.conflict_booking_id) for r in df.collect()}


@pytest.fixture(params=["plain", "ranges", "blocks"])
def scan_mode(request, monkeypatch):
    if request.param == "ranges":
        monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 5)
        monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 7)
    if request.param == "blocks":
        monkeypatch.setattr(intervals, "MAX_CLUSTER", 4)
        monkeypatch.setattr(intervals, "BLOCK_ROWS", 5)
    return request.param


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_admission_equals_replay(spark, folder, scan_mode):
    bookings = load(spark, sf_dir(folder), "booking")
    got = as_dict(intervals.admit_intervals(bookings))
    assert got == replay_admission(tuples(bookings))


def test_incremental_admission_equals_replay(spark, scan_mode):
    bookings = load(spark, sf_dir("odd"), "booking")
    cut = F.col("check_in") < F.lit(dt.date(2025, 1, 1))
    stored, requests = bookings.where(cut), bookings.where(~cut)
    got = as_dict(intervals.admit_intervals(requests, existing=stored))
    assert got == replay_admission(tuples(requests), tuples(stored))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_guarded_updates_equal_replay(spark, folder, scan_mode):
    bookings = load(spark, sf_dir(folder), "booking")
    decisions, after = intervals.guard_updates(bookings, F.col("status") == "Booked",
                                               F.date_add("check_out", 1))
    rows = tuples(bookings)
    wants = {r.booking_id: r.check_out + dt.timedelta(days=1)
             for r in bookings.where(F.col("status") == "Booked").collect()}
    expect = replay_updates(rows, wants)
    got = {r.booking_id: (r.accepted, r.check_out) for r in decisions.collect()}
    assert got == expect
    changed = {r.booking_id: r.check_out for r in after.collect()}
    for bid, (ok, end) in expect.items():
        assert changed[bid] == end


def test_chain_accepts_first_and_third(spark):
    # A overlaps B, B overlaps C, A does not overlap C: A and C are admitted.
    rows = [(1, 7, dt.date(2025, 1, 1), dt.date(2025, 1, 5)),
            (2, 7, dt.date(2025, 1, 4), dt.date(2025, 1, 8)),
            (3, 7, dt.date(2025, 1, 6), dt.date(2025, 1, 9)),
            (4, 7, dt.date(2025, 1, 9), dt.date(2025, 1, 9)),
            (5, 7, dt.date(2025, 1, 8), dt.date(2025, 1, 3)),
            (6, 8, dt.date(2025, 1, 1), dt.date(2025, 1, 5))]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    got = as_dict(intervals.admit_intervals(df))
    assert got == replay_admission(rows)
    assert got[1][1] and not got[2][1] and got[3][1] and got[6][1]
    assert got[2][2] == 1


def test_same_day_turnover_is_not_an_overlap(spark):
    rows = [(1, 1, dt.date(2025, 11, 1), dt.date(2025, 11, 5)),
            (2, 1, dt.date(2025, 11, 3), dt.date(2025, 11, 6)),
            (3, 1, dt.date(2025, 11, 5), dt.date(2025, 11, 7))]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    got = as_dict(intervals.admit_intervals(df))
    assert got == {1: (1, True, None), 2: (1, False, 1), 3: (1, True, None)}
    pairs = {(r.booking_id_a, r.booking_id_b) for r in intervals.overlap_pairs(df).collect()}
    assert pairs == {(1, 2), (2, 3)}


def test_overlap_pairs_split_long_stays_by_time(spark):
    # A stay spanning many 30-day ranges meets others in several ranges; each pair once.
    rows = [(1, 1, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
            (2, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 2)),
            (3, 1, dt.date(2024, 6, 1), dt.date(2024, 9, 1)),
            (4, 1, dt.date(2024, 8, 30), dt.date(2024, 8, 1)),
            (5, 2, dt.date(2024, 3, 1), dt.date(2024, 3, 2))]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    got = sorted((r.booking_id_a, r.booking_id_b) for r in intervals.overlap_pairs(df).collect())
    want = sorted((a[0], b[0]) for a in rows for b in rows
                  if a[0] < b[0] and a[1] == b[1] and overlaps(a[2], a[3], b[2], b[3]))
    assert got == want


def test_admission_decides_every_request_once(spark):
    bookings = load(spark, sf_dir("sf0.01"), "booking")
    d = intervals.admit_intervals(bookings)
    assert d.count() == bookings.count() == d.select("booking_id").distinct().count()
    pdf = d.toPandas()
    assert pd.isna(pdf.loc[pdf.accepted, "conflict_booking_id"]).all()
    assert pdf.loc[~pdf.accepted, "conflict_booking_id"].notna().all()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_conflict_report_counts_replayed_rejections(spark, folder, out_dir):
    bookings = load(spark, sf_dir(folder), "booking")
    got = {(r.room_id, r.month): (r.requests, r.rejected)
           for r in stays.overlap_conflict_report(spark, sf_dir(folder), out_dir).collect()}
    decided = replay_admission(tuples(bookings))
    want = {}
    for bid, room, ci, _ in tuples(bookings):
        cell = (room, ci.replace(day=1) if ci else None)
        n, bad = want.get(cell, (0, 0))
        want[cell] = (n + 1, bad + (not decided[bid][1]))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_requests_are_admitted_by_arrival_time(spark, folder, out_dir, scan_mode):
    stored = tuples(load(spark, sf_dir(folder), "booking"))
    requests = load(spark, sf_dir(folder), "stay_request").distinct().collect()
    taken, want = {}, {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        def hits(rows, r=r):
            return min((i for i, room, ci, co in rows
                        if room == r.room_id and overlaps(r.check_in, r.check_out, ci, co)), default=None)
        found = hits(stored), hits(taken.values())
        want[r.request_id] = (r.room_id, found == (None, None), *found)
        if found == (None, None):
            taken[r.request_id] = (r.request_id, r.room_id, r.check_in, r.check_out)
    got = stays.admit_stay_requests(spark, sf_dir(folder), out_dir)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    after = spark.read.parquet(f"{out_dir}/stays")
    new = after.where(F.col("booking_id") > max(i for i, *_ in stored))
    assert after.count() == len(stored) + len(taken) and new.where("status = 'Booked'").count() == len(taken)
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == len(want) - len(taken)


def test_a_long_chain_is_decided_over_many_blocks(spark, monkeypatch):
    # Each stay overlaps the next, and they arrive in time order: every other one is accepted.
    monkeypatch.setattr(intervals, "MAX_CLUSTER", 100)
    monkeypatch.setattr(intervals, "BLOCK_ROWS", 150)
    start = dt.date(2025, 1, 1)
    rows = [(i, 1, start + dt.timedelta(2 * i), start + dt.timedelta(2 * i + 3)) for i in range(600)]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    got = as_dict(intervals.admit_intervals(df))
    assert got == {i: (1, i % 2 == 0, None if i % 2 == 0 else i - 1) for i in range(600)}
