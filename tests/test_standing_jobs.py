"""Jobs that judge rows one after another or continue earlier runs, against plain replays.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, duck, sf_dir
from tablerules.operators import asof, coverage
from tablerules.plans import catalogue, stays
from tablerules.sources import load
from tablerules.sources.schemas import CATALOGUE_COLUMNS

D = dt.date


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_inserts_are_judged_in_order(spark, folder, out_dir):
    d = sf_dir(folder)
    inserts = (load(spark, d, "service_change").distinct().where(F.col("op") == "upsert")
               .select("seq", *CATALOGUE_COLUMNS))
    got = catalogue.insert_services(spark, d, inserts, out_dir)
    taken = {r[0] for r in duck(d).execute("SELECT service_id FROM service WHERE fragment = 'A'").fetchall()}
    stored = len(taken)
    want = []
    for r in sorted(inserts.collect(), key=lambda r: (r.seq, r.service_id or 0)):
        broken = [name for name, bad in (
            ("key_new", r.service_id in taken), ("key_required", r.service_id is None),
            ("name_required", r.service_name is None),
            ("price_limit", r.price is not None and r.price > 90),
            ("price_non_negative", r.price is not None and r.price < 0),
            ("status_domain", r.status is not None and r.status not in ("Active", "Inactive", "Pending")),
        ) if bad]
        if not broken:
            taken.add(r.service_id)
        want.append((r.seq, r.service_id, not broken, broken))
    assert_same_bag(got.collect(), want)
    assert spark.read.parquet(f"{out_dir}/service_a").count() == len(taken) >= stored
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == sum(not w[2] for w in want)


def test_audit_trail_continues_and_repeats(spark, out_dir):
    d = sf_dir("odd")
    log, (opening, _) = load(spark, d, "service_change"), catalogue.fragment_parts(spark, d)
    last = log.agg(F.max("seq")).first()[0]
    parts = [log.where(F.col("seq") <= last // 3), log.where(F.col("seq") <= last // 2),
             log.where(F.col("seq") <= last // 2), log]
    rows = [catalogue.continue_audit(spark, out_dir, i, p, opening).first()
            for i, p in enumerate(parts, 1)]
    assert rows[2].added == 0 and rows[2].bef_total == rows[2].aft_total == rows[1].aft_total
    assert rows[0].bef_total == 0 and rows[3].bef_total == rows[2].aft_total

    def state():
        return (spark.read.parquet(f"{out_dir}/audit").drop("run").collect(),
                spark.read.parquet(f"{out_dir}/service_a/run=4").collect())
    trail, fragment = state()
    assert_same_bag(trail, catalogue.audit_service_totals(spark, d).collect())
    assert_same_bag(fragment, catalogue.apply_service_changes(spark, d).select(*CATALOGUE_COLUMNS).collect())
    assert catalogue.continue_audit(spark, out_dir, 2, parts[1], opening).first() == rows[1]
    again = state()
    assert_same_bag(again[0], trail)
    assert_same_bag(again[1], fragment)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_folios_are_loaded_whole(spark, folder, out_dir):
    d = sf_dir(folder)
    t = {n: load(spark, d, n).collect() for n in ("booking", "charge", "payment", "guest", "room")}
    guests, rooms = {g.guest_id for g in t["guest"]}, {r.room_id for r in t["room"]}
    broken, counts = {}, {}
    for name in ("booking", "charge", "payment"):
        for r in t[name]:
            counts[r.booking_id] = counts.get(r.booking_id, 0) + 1
            faults = broken.setdefault(r.booking_id, set())
            if name == "booking":
                faults |= {"guest_fk"} if r.guest_id not in guests else set()
                faults |= {"room_fk"} if r.room_id not in rooms else set()
                faults |= {"status_length"} if len(r.status or "") > 20 else set()
            elif name == "charge":
                faults |= {"description_length"} if len(r.description or "") > 100 else set()
            else:
                faults |= {"method_length"} if len(r.method or "") > 50 else set()
    stay = {b.booking_id: b for b in t["booking"]}
    messages, admitted = {}, {}
    for i in sorted(broken):
        if i not in stay:
            broken[i].add("booking_fk")
        elif not broken[i]:
            b = stay[i]
            others = admitted.setdefault(b.room_id, [])
            if any(b.check_in < o.check_out and b.check_out > o.check_in for o in others):
                broken[i].add("room_free")
                messages[i] = f"Room {b.room_id} is already booked for these dates."
            else:
                others.append(b)
    want = [(i, not f, counts[i], sorted(f), messages.get(i)) for i, f in broken.items()]
    assert_same_bag(stays.load_stay_folios(spark, d, out_dir).collect(), want)
    for name in ("booking", "charge", "payment"):
        kept = spark.read.parquet(f"{out_dir}/{name}")
        assert_same_bag(kept.collect(), [r for r in t[name] if not broken[r.booking_id]])
        assert kept.count() + spark.read.parquet(f"{out_dir}/quarantine_{name}").count() == len(t[name])


def test_latest_change_at_is_the_same_over_many_ranges(spark):
    events = spark.createDataFrame([(i, 1 if i % 3 else i, (i * 7) % 50) for i in range(90)]
                                   + [(90, None, 3), (91, 1, None)], "id long, k long, t long")
    log = spark.createDataFrame([(s, 1 if s % 2 else s, (s * 11) % 50) for s in range(60)],
                                "seq long, k long, at long")
    got = asof.latest_change_at(events, log, "k", "t", "at", "seq", ["at"], rows_per_range=10)
    changes = log.collect()
    want = [(e.id, max((c.seq for c in changes if None not in (e.k, e.t) and c.k == e.k and c.at <= e.t),
                       default=None)) for e in events.collect()]
    assert_same_bag(got.select("id", "change.seq").collect(), want)


def test_courses_join_adjacent_days(spark):
    rows = [(1, D(2024, 1, 1), D(2024, 1, 3), Decimal("2.00")), (1, D(2024, 1, 4), D(2024, 1, 5), None),
            (1, D(2024, 1, 7), None, Decimal("1.50")), (1, D(2024, 1, 8), D(2024, 1, 8), Decimal("4.00"))]
    df = spark.createDataFrame(rows, "k int, a date, b date, dose decimal(6,2)")
    assert_same_bag(coverage.courses(df, ["k"], "a", "b", "dose").collect(),
                    [(1, D(2024, 1, 1), D(2024, 1, 5), 2, Decimal(2)),
                     (1, D(2024, 1, 7), None, 2, Decimal("5.5"))])
