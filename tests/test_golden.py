"""The worked examples of the hotel scripts, rebuilt as small tables in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, sf_dir
from tablerules.functions.expr import days_before
from tablerules.functions.rules import Check, ForeignKey, NotNull
from tablerules.operators import audit, changes, fragments, graph, intervals, limits, prefix
from tablerules.operators import quality, reports
from tablerules.plans.catalogue import change_rules, fragment_parts
from tablerules.plans.hierarchy import expanded_report
from tablerules.plans.prescriptions import prescription_rules
from tablerules.plans.stays import free_rooms
from tablerules.sources import load
from tablerules.sources.schemas import SPECS

CAT = "service_id long, service_name string, service_type string, price decimal(10,2), status string"
CHG = ("seq long, txn_id long, op string, changed_at timestamp_ntz, service_id long, "
       "service_name string, service_type string, price decimal(10,2), status string")

FRAG_A = [(1, "Room Cleaning", "Housekeeping", D("25"), "Active"),
          (3, "Airport Transfer", "Transport", D("50"), "Active"),
          (5, "Spa Massage", "Wellness", D("80"), "Active"),
          (7, "Breakfast Buffet", "Food", D("15"), "Active"),
          (9, "Laundry Service", "Housekeeping", D("20"), "Active")]
FRAG_B = [(2, "Pool Access", "Recreation", D("10"), "Active"),
          (4, "Gym Session", "Fitness", D("12"), "Active"),
          (6, "Dinner Service", "Food", D("45"), "Active"),
          (8, "Car Rental", "Transport", D("75"), "Active"),
          (10, "Meeting Room", "Business", D("100"), "Active")]


def t(n):
    return dt.datetime(2025, 1, 1, 12, 0, n)


@pytest.fixture()
def fragments_ab(spark):
    return spark.createDataFrame(FRAG_A, CAT), spark.createDataFrame(FRAG_B, CAT)


def test_reconciliation_counts_and_checksums(spark, fragments_ab):
    a, b = fragments_ab
    parts = {"service_a": a, "service_b": b, "service_all": fragments.recombine([a, b])}
    counts = {r.table_name: r.row_count for r in fragments.reconcile_counts(parts).collect()}
    sums = {r.table_name: r.checksum for r in fragments.reconcile_checksums(parts, "service_id").collect()}
    assert counts == {"service_a": 5, "service_b": 5, "service_all": 10}
    assert sums == {"service_a": 25, "service_b": 30, "service_all": 55}


def test_checksum_keeps_sign_of_negative_keys(spark):
    df = spark.createDataFrame([(-5,), (92,), (194,)], "service_id long")
    got = fragments.reconcile_checksums({"x": df}, "service_id").first().checksum
    assert got == -5 + 92 + 0


def test_totals_by_type(spark, fragments_ab):
    a, b = fragments_ab
    got = [(r.service_type, r.service_count, r.total_price)
           for r in reports.totals_by_type(fragments.recombine([a, b])).collect()]
    assert got == [("Business", 1, D("100")), ("Fitness", 1, D("12")), ("Food", 2, D("60")),
                   ("Housekeeping", 2, D("45")), ("Recreation", 1, D("10")),
                   ("Transport", 2, D("125")), ("Wellness", 1, D("80"))]


def _audit_log(spark):
    # Fragment A after the two-fragment insert (id 11 at 30) and the +5 on id 1;
    # then the four audited statements and the two guarded ones that pass.
    base = FRAG_A[:]
    base[0] = (1, "Room Cleaning", "Housekeeping", D("30"), "Active")
    base.append((11, "Late Checkout", "Room", D("30"), "Active"))
    log = [(1, 1, "upsert", t(1), 1, "Room Cleaning", "Housekeeping", D("30"), "Active"),
           (2, 1, "upsert", t(2), 15, "Mini Bar", "Food", D("8"), "Active"),
           (3, 1, "delete", t(3), 9, None, None, None, None),
           (4, 1, "upsert", t(4), 3, "Airport Transfer", "Transport", D("52"), "Active"),
           (5, 2, "upsert", t(5), 1, "Room Cleaning", "Housekeeping", D("85"), "Active"),
           (6, 2, "upsert", t(6), 16, "Standard Service", "Basic", D("50"), "Active")]
    return spark.createDataFrame(base, CAT), spark.createDataFrame(log, CHG)


@pytest.mark.parametrize("mode", ["plain", "ranges"])
def test_audit_trails(spark, monkeypatch, mode):
    if mode == "ranges":
        monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 1)
        monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 2)
    base, log = _audit_log(spark)
    prev = [(r.seq, r.bef_total, r.aft_total)
            for r in audit.audit_totals(base, log).orderBy("seq").collect()]
    assert prev == [(1, 0, 225), (2, 225, 233), (3, 233, 213), (4, 213, 215),
                    (5, 215, 270), (6, 270, 320)]
    high = [(r.seq, r.bef_total) for r in
            audit.audit_totals(base, log, before="high_water").orderBy("seq").collect()]
    assert high == [(1, 0), (2, 225), (3, 233), (4, 233), (5, 233), (6, 270)]


@pytest.mark.parametrize("before, want", [
    ("previous", {None: 5, 1: 0, 2: 5, 3: 9, 4: 9, 5: 7, 6: None}),
    ("high_water", {None: 0, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 9})])
@pytest.mark.parametrize("mode", ["plain", "ranges"])
def test_audit_of_repeated_and_incomplete_changes(spark, monkeypatch, mode, before, want):
    if mode == "ranges":
        monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 1)
        monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 2)
    base = spark.createDataFrame([(1, "x", "y", D("5"), "Active")], CAT)
    log = [(1, "noop", None, None), (2, "upsert", 2, D("4")), (3, "upsert", None, D("8")),
           (4, "upsert", 2, D("2")), (5, "delete", 1, None), (5, "delete", 2, D("2")),
           (6, None, 1, D("3")), (None, "upsert", 7, D("6"))]
    rows = [(seq, 1, op, t(seq or 0), key, None, None, price, None) for seq, op, key, price in log]
    trail = audit.audit_totals(base, spark.createDataFrame(rows + rows[:6], CHG), before=before).collect()
    assert {r.seq: r.bef_total for r in trail} == want and len(trail) == len(want)
    assert {r.seq: r.aft_total for r in trail} == {None: 5, 1: 5, 2: 9, 3: 9, 4: 7, 5: None, 6: None}
    assert all(r.changed_at == t(r.seq or 0) for r in trail)


def test_audit_of_an_emptied_table_and_a_noop(spark):
    base = spark.createDataFrame([(1, "x", "y", D("5"), "Active")], CAT)
    log = spark.createDataFrame([(1, 1, "noop", t(1), None, None, None, None, None),
                                 (2, 1, "delete", t(2), 1, None, None, None, None),
                                 (3, 2, "upsert", t(2), 2, "z", "y", None, "Active"),
                                 (3, 2, "upsert", t(2), 2, "z", "y", None, "Active"),
                                 (4, 3, "upsert", t(3), 4, "w", "y", D("7"), "Active")], CHG)
    got = [(r.seq, r.bef_total, r.aft_total) for r in audit.audit_totals(base, log).orderBy("seq").collect()]
    assert got == [(1, 0, 5), (2, 5, None), (3, None, None), (4, None, 7)]


def test_change_merge_and_price_guard(spark):
    base, log = _audit_log(spark)
    extra = spark.createDataFrame(
        [(7, 3, "upsert", t(7), 3, "Airport Transfer", "Transport", D("95"), "Active"),
         (8, 4, "upsert", t(8), 17, "Premium Service", "Luxury", D("120"), "Active"),
         (9, 5, "upsert", t(9), 18, "Edge", "Basic", D("90.00"), "Active")], CHG)
    rules = limits.limits_table(spark, [("MAX_SERVICE_PRICE", D("90.00"), "Y")])
    after, rejected = limits.enforce_limit(base, log.unionByName(extra), rules, "MAX_SERVICE_PRICE")
    final = {r.service_id: r.price for r in after.collect()}
    assert final == {1: 85, 3: 52, 5: 80, 7: 15, 11: 30, 15: 8, 16: 50, 18: D("90.00")}
    msgs = {r.service_id: (r.error_code, r.message) for r in rejected.collect()}
    assert msgs == {3: (-20001, "Service price 95.00 exceeds maximum allowed threshold of 90.00"),
                    17: (-20001, "Service price 120.00 exceeds maximum allowed threshold of 90.00")}


@pytest.mark.parametrize("rule,expect", [
    (("MAX_SERVICE_PRICE", D("90.00"), "N"), [0, 0, 0]),
    (("OTHER_RULE", D("90.00"), "Y"), [0, 0, 0]),
    (("MAX_SERVICE_PRICE", None, "Y"), [0, 0, 0]),
    (("MAX_SERVICE_PRICE", D("90.00"), "Y"), [0, 1, 0]),
])
def test_limit_alert_cases(spark, rule, expect):
    df = spark.createDataFrame([(1, D("90.00")), (2, D("90.01")), (3, None)],
                               "id long, price decimal(10,2)")
    got = limits.flag_over_limit(df, limits.limits_table(spark, [rule]), "MAX_SERVICE_PRICE", "price")
    assert [r.alert for r in got.orderBy("id").collect()] == expect


def test_transaction_is_all_or_nothing(spark):
    log = spark.createDataFrame(
        [(1, 10, "upsert", t(1), 11, "Late Checkout", "Room", D("30"), "Active"),
         (2, 10, "upsert", t(2), 12, "Early Checkin", "Room", D("-1"), "Active"),
         (3, 11, "upsert", t(3), 13, "Ok", "Room", D("1"), "Active"),
         (3, 11, "upsert", t(3), 13, "Ok", "Room", D("1"), "Active"),
         (4, 12, "delete", t(4), None, None, None, None, None),
         (5, 13, "upsert", t(5), 14, None, "Room", D("1"), "active")], CHG)
    admitted, verdicts = changes.admit_batches(log, change_rules(), "txn_id")
    got = {r.txn_id: (r.accepted, r.row_count, r.failed_rules) for r in verdicts.collect()}
    assert got == {10: (False, 2, ["price_non_negative"]), 11: (True, 1, []),
                   12: (False, 1, ["key_required"]),
                   13: (False, 1, ["name_required", "status_domain"])}
    assert [r.seq for r in admitted.collect()] == [3]


def test_hierarchy_walk_and_report(spark, fragments_ab):
    edges = spark.createDataFrame(
        [(None, 100, "ROOT"), (100, 200, "CATEGORY"), (100, 300, "CATEGORY"),
         (200, 7, "SERVICE"), (200, 6, "SERVICE"), (300, 2, "SERVICE"), (300, 4, "SERVICE"),
         (300, 8, "SERVICE"), (300, 8, "service "), (900, 901, None), (901, 900, None)],
        "parent_id long, child_id long, relation_type string")
    a, b = fragments_ab
    walked = graph.expand_hierarchy(edges)
    paths = {r.child_id: r.path for r in walked.collect()}
    assert paths[7] == "100->200->7" and paths[100] == "100"
    report = expanded_report(walked, fragments.recombine([a, b])).collect()
    assert [(r.child_id, r.depth, r.node_type) for r in report] == [
        (100, 0, "ROOT"), (200, 1, "CATEGORY"), (300, 1, "CATEGORY"), (2, 2, "SERVICE"),
        (4, 2, "SERVICE"), (6, 2, "SERVICE"), (7, 2, "SERVICE"), (8, 2, "SERVICE")]
    assert [r.service_name for r in report][:3] == [None, None, None]
    problems = {(r.node_id, r.problem) for r in graph.hierarchy_problems(edges).collect()}
    assert problems == {(900, "cycle"), (901, "cycle"), (900, "unreachable"),
                        (901, "unreachable")}


def test_reachable_cycle_raises(spark):
    edges = spark.createDataFrame([(None, 1, None), (1, 2, None), (2, 3, None), (3, 2, None)],
                                  "parent_id long, child_id long, relation_type string")
    with pytest.raises(graph.CycleError):
        graph.expand_hierarchy(edges).collect()


def test_two_parents_give_two_paths(spark):
    edges = spark.createDataFrame([(None, 1, None), (1, 2, None), (1, 3, None), (2, 4, None),
                                   (3, 4, None), (4, 5, None)],
                                  "parent_id long, child_id long, relation_type string")
    paths = sorted(r.path for r in graph.expand_hierarchy(edges).where("child_id = 5").collect())
    assert paths == ["1->2->4->5", "1->3->4->5"]
    probs = {(r.node_id, r.problem) for r in graph.hierarchy_problems(edges).collect()}
    assert probs == {(4, "several_parents")}


def test_transitive_inference(spark):
    facts = [("RoomService", "isA", "FoodService"), ("BreakfastService", "isA", "FoodService"),
             ("DinnerService", "isA", "FoodService"), ("LuxuryService", "isA", "PremiumService"),
             ("SpaService", "isA", "LuxuryService"), ("TransportService", "isA", "EssentialService"),
             ("AirportTransfer", "isA", "TransportService"), ("CarRental", "isA", "TransportService"),
             ("BreakfastBuffet", "isA", "BreakfastService"), ("BreakfastBuffet", "ISA", "X"),
             ("SpaService ", "isA", "Y"), ("CarRental", "isA", None)]
    df = spark.createDataFrame(facts, "s string, p string, o string")
    got = {(r.subclass, r.superclass, r.depth) for r in graph.transitive_closure(df).collect()}
    assert len(got) == 14
    assert {("BreakfastBuffet", "FoodService", 2), ("SpaService", "PremiumService", 2),
            ("AirportTransfer", "EssentialService", 2), ("CarRental", "EssentialService", 2),
            ("SpaService ", "Y", 1)} <= got


def test_inference_cycle_raises(spark):
    df = spark.createDataFrame([("a", "isA", "b"), ("b", "isA", "a")], "s string, p string, o string")
    with pytest.raises(graph.CycleError):
        graph.transitive_closure(df)


def test_prescription_rules(spark):
    guests = spark.createDataFrame([(1,), (2,), (3,), (4,)], "guest_id long")
    meds = spark.createDataFrame(
        [(1, 1, "Aspirin", D("-50"), dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
         (2, 1, "Ibuprofen", D("200"), dt.date(2024, 2, 1), dt.date(2024, 1, 15)),
         (3, 1, None, D("100"), dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
         (4, 999, "Paracetamol", D("500"), dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
         (5, 1, "Amoxicillin", D("500"), dt.date(2024, 1, 1), dt.date(2024, 1, 10)),
         (6, 2, "Blood Pressure Medication", D("25.50"), dt.date(2024, 1, 1), None),
         (7, 2, "Vitamin", None, dt.date(2024, 1, 1), None)],
        "patient_med_id long, patient_id long, med_name string, dose_mg decimal(6,2), "
        "start_dt date, end_dt date")
    accepted, rejected = quality.validate(meds, prescription_rules(guests))
    assert sorted(r.patient_med_id for r in accepted.collect()) == [5, 6, 7]
    assert {r.patient_med_id: r.violations for r in rejected.collect()} == {
        1: ["dose_non_negative"], 2: ["date_order"], 3: ["name_required"], 4: ["patient_fk"]}


def test_stays_bills_and_room_release(spark):
    rt = spark.createDataFrame([(1, "Single", D("50"), 1), (2, "Double", D("80"), 2),
                                (3, "Suite", D("150"), 4)],
                               "room_type_id long, type_name string, price_per_night decimal(10,2), capacity int")
    rooms = spark.createDataFrame([(1, 1, "Available", 1, None), (2, 1, "Occupied", 1, None),
                                   (3, 2, None, 2, None), (4, 2, "available", 2, None),
                                   (5, 3, "Occupied ", 3, None)],
                                  "room_id long, room_type_id long, status string, floor int, description string")
    guests = spark.createDataFrame([(i, f"guest_{i}") for i in range(1, 6)],
                                   "guest_id long, full_name string")
    d = dt.date
    bookings = spark.createDataFrame(
        [(1, 1, 1, d(2025, 10, 25), d(2025, 10, 28), "Booked"),
         (2, 2, 3, d(2025, 10, 26), d(2025, 10, 30), "Booked"),
         (3, 3, 5, d(2025, 10, 27), d(2025, 10, 29), "Booked"),
         (4, 4, 2, d(2025, 10, 28), d(2025, 10, 31), "Booked"),
         (5, 5, 4, d(2025, 10, 29), d(2025, 11, 2), "Booked")],
        "booking_id long, guest_id long, room_id long, check_in date, check_out date, status string")
    charges = spark.createDataFrame(
        [(1, 1, "Laundry", D("15")), (2, 1, "Breakfast", D("20")), (3, 2, "Lunch", D("25")),
         (4, 3, "Spa", D("50")), (5, 4, "Dinner", D("30")), (6, 4, "Dinner", D("30"))],
        "charge_id long, booking_id long, description string, cost decimal(10,2)")
    bills = {r.booking_id: r.total_cost
             for r in reports.booking_totals(bookings, guests, rooms, rt, charges).collect()}
    assert bills == {1: D("85.00"), 2: D("105.00"), 3: D("200.00"), 4: D("110.00"), 5: D("80.00")}
    high = reports.high_charges(charges, bookings, guests).collect()
    assert [(r.full_name, r.description, r.cost) for r in high] == [("guest_3", "Spa", D("50.00"))]
    freed = {r.room_id: r.status for r in free_rooms(rooms, bookings, d(2025, 10, 31)).collect()}
    assert freed == {1: "Available", 2: "Occupied", 3: None, 4: "available", 5: "Available"}


def test_defaults_only_for_omitted_columns(spark):
    given = spark.createDataFrame([(1, None), (2, "Cancelled")], "booking_id long, status string")
    omitted = spark.createDataFrame([(3,)], "booking_id long")
    a = changes.with_defaults(given, SPECS["booking"])
    b = changes.with_defaults(omitted, SPECS["booking"])
    got = {r.booking_id: r.status for r in a.unionByName(b).collect()}
    assert got == {1: None, 2: "Cancelled", 3: "Booked"}


def test_keys_continue_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 2)
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 3)
    stored = spark.createDataFrame([(40,), (7,)], "booking_id long")
    rows = spark.createDataFrame([(i, (i * 7) % 5) for i in range(1, 12)], "booking_id long, d long")
    bucket = prefix.plan_buckets(rows, None, "d")
    assert bucket is not None
    got = changes.assign_keys(rows, stored, "booking_id", ["d", "booking_id"], bucket, "new_id")
    pairs = sorted((r.d, r.booking_id, r.new_id) for r in got.collect())
    assert [p[2] for p in pairs] == list(range(41, 52))


def test_new_keys_are_64_bit_across_the_32_bit_limit(spark):
    top = 2**31 - 2
    stored = spark.createDataFrame([(top,), (7,)], "booking_id long")
    rows = spark.createDataFrame([(i, i % 3) for i in range(1, 6)], "booking_id long, d long")
    got = changes.assign_keys(rows, stored, "booking_id", ["d", "booking_id"], None, "new_id")
    assert dict(got.dtypes)["new_id"] == "bigint"
    assert sorted(r.new_id for r in got.collect()) == list(range(top + 1, top + 6))
    small = changes.assign_keys(rows, spark.createDataFrame([(3,)], "booking_id long"),
                                "booking_id", ["d", "booking_id"], None, "new_id")
    assert dict(small.dtypes)["new_id"] == "bigint"


def test_null_passes_checks_but_not_required(spark):
    df = spark.createDataFrame([(1, None, None), (2, -1, "x"), (3, 1, None)],
                               "id long, amount int, name string")
    parent = spark.createDataFrame([(1,), (3,)], "id long")
    rules = [Check("amount_positive", F.col("amount") > 0), NotNull("name_required", "name"),
             ForeignKey("id_fk", ("id",), parent)]
    got = {r.id: r.violations for r in quality.with_violations(df, rules).collect()}
    assert got == {1: ["name_required"], 2: ["amount_positive", "id_fk"], 3: ["name_required"]}
    summary = {r.rule: r.violations for r in quality.violation_summary(df, rules).collect()}
    assert summary == {"amount_positive": 1, "name_required": 2, "id_fk": 1}


def test_admission_from_the_stays_script(spark):
    d = dt.date
    df = spark.createDataFrame([(6, 1, d(2025, 11, 1), d(2025, 11, 5)),
                                (7, 1, d(2025, 11, 3), d(2025, 11, 6))],
                               "booking_id long, room_id long, check_in date, check_out date")
    got = {r.booking_id: (r.accepted, r.conflict_booking_id)
           for r in intervals.admit_intervals(df).collect()}
    assert got == {6: (True, None), 7: (False, 6)}


def test_strict_price_guard_raises_the_first_refusal(spark):
    base, log = _audit_log(spark)
    rules = limits.limits_table(spark, [("MAX_SERVICE_PRICE", D("90.00"), "Y")])
    after, rejected = limits.enforce_limit(base, log, rules, "MAX_SERVICE_PRICE", strict=True)
    # Six stored rows; the log adds ids 15 and 16 and deletes 9.
    assert rejected.count() == 0 and after.count() == 7
    extra = spark.createDataFrame(
        [(8, 4, "upsert", t(8), 17, "Premium Service", "Luxury", D("120"), "Active"),
         (7, 3, "upsert", t(7), 3, "Airport Transfer", "Transport", D("95"), "Active")], CHG)
    with pytest.raises(quality.RuleViolation) as err:
        limits.enforce_limit(base, log.unionByName(extra), rules, "MAX_SERVICE_PRICE",
                             strict=True)
    assert err.value.code == -20001
    assert str(err.value) == "Service price 95.00 exceeds maximum allowed threshold of 90.00"
    assert [r.seq for r in err.value.rows] == [7, 8]


def test_strict_validation_raises_with_the_offending_rows(spark):
    rows = spark.createDataFrame([(1, 5), (2, -1), (3, None)], "id long, dose long")
    rules = [Check("dose_not_negative", F.col("dose") >= 0)]
    accepted, _ = quality.validate(rows, rules)
    assert accepted.count() == 2
    with pytest.raises(quality.RuleViolation) as err:
        quality.validate(rows, rules, strict=True)
    assert [(r.id, r.violations) for r in err.value.rows] == [(2, ["dose_not_negative"])]


def test_days_before_keeps_the_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 2, 18, 30), 2), (dt.datetime(2024, 3, 1, 0, 0), 1),
                                (None, 3)], "ts timestamp_ntz, n int")
    got = [r.back for r in df.select(days_before(F.col("ts"), F.col("n")).alias("back")).collect()]
    assert got == [dt.datetime(2025, 2, 28, 18, 30), dt.datetime(2024, 2, 29, 0, 0), None]
    fixed = df.select(days_before(F.col("ts"), 10).alias("back")).first().back
    assert fixed == dt.datetime(2025, 2, 20, 18, 30)


def test_value_changes_split_in_ranges_equal_the_plain_scan(spark, monkeypatch):
    d = sf_dir("odd")
    a, _ = fragment_parts(spark, d)
    log = load(spark, d, "service_change")
    plain = changes.value_changes(a, log).collect()
    monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 5)
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 7)
    split = changes.value_changes(a, log).collect()
    assert sorted(map(tuple, split), key=repr) == sorted(map(tuple, plain), key=repr)
    assert len(plain) > 0


def test_limit_function_reads_the_stored_rule(spark):
    rules = [("MAX_SERVICE_PRICE", D("90.00"), "Y"), ("OTHER", D("1.00"), "Y")]
    for rule, want in (([*rules], [0, 1, 0]), ([("MAX_SERVICE_PRICE", D("90.00"), "N")], [0, 0, 0]),
                       ([("MAX_SERVICE_PRICE", None, "Y")], [0, 0, 0]), (rules[1:], [0, 0, 0]),
                       ([("MAX_SERVICE_PRICE", D("89.99"), "Y")], [1, 1, 0])):
        limits.create_limit_function(spark, limits.limits_table(spark, rule), "MAX_SERVICE_PRICE")
        got = spark.sql("SELECT should_alert(1, 90.00) a, should_alert(NULL, 90.01) b, should_alert(1, NULL) c")
        assert list(got.first()) == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_recent_spend_ends_at_the_present_moment_by_default(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(1, 5, 9, now - dt.timedelta(days=12), D(4)), (2, 5, 9, now - dt.timedelta(days=2), D(2)),
            (3, 5, 9, now - dt.timedelta(days=1), None), (4, 5, 9, now + dt.timedelta(days=1), D(8))]
    df = spark.createDataFrame(rows, "service_booking_id long, guest_id long, service_id long, "
                                     "booking_date timestamp_ntz, amount decimal(10,2)")
    got = {r[0]: (r[3], r[4]) for r in reports.recent_spend(df).collect()}
    assert got == {1: (1, 4), 2: (2, 6), 3: (2, 2)}


def test_recent_spend_over_period_ends_repeats_and_missing_values(spark):
    start, ten, tick = dt.datetime(2024, 12, 20), dt.timedelta(days=10), dt.timedelta(microseconds=1)
    dates = [start + n * dt.timedelta(days=5) for n in range(12)] + [start + ten + tick, start, None]
    rows = [(i, guest, 9, when, None if i % 5 == 4 else D(i + 1))
            for guest in (1, 2, None) for i, when in enumerate(dates)]
    rows += rows[:7] + rows[:3] + [(0, 1, 8, dates[0], D(1)), (0, 1, None, dates[0], None)]
    df = spark.createDataFrame(rows, "service_booking_id long, guest_id long, service_id long, "
                                     "booking_date timestamp_ntz, amount decimal(10,2)")
    kept = [r for r in set(rows) if r[1] and r[3]]
    want = []
    for i, guest, _, when, _ in kept:
        near = [r[4] or 0 for r in kept if r[1] == guest and when - ten <= r[3] <= when]
        want.append((i, guest, when, len(near), D(sum(near))))
    assert_same_bag(reports.recent_spend(df, as_of=dt.datetime(2026, 1, 1)).collect(), want)


def test_a_chain_of_classes_takes_few_joins(spark, monkeypatch):
    steps = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: steps.append(1) or cut(df))
    facts = [(f"c{i}", "isA", f"c{i + 1}") for i in range(200)]
    got = graph.transitive_closure(spark.createDataFrame(facts, "s string, p string, o string"))
    want = {(f"c{i}", f"c{j}", j - i) for i in range(201) for j in range(i + 1, 201)}
    assert {tuple(r) for r in got.collect()} == want and len(steps) <= 10
    with pytest.raises(graph.CycleError):
        graph.transitive_closure(spark.createDataFrame(facts + [("c200", "isA", "c0")], "s string, p string, o string"))
