"""Jobs over room stays: bills, revenue, room status, double-booking admission,
stay-table rules, purges.

Every job takes ``(spark, data_dir)`` and an optional ``out_dir``; tables are read
under their declared types from ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.functions.rules import (
    FitsDecimal, ForeignKey, MaxLength, NotNull, Rule,
)
from tablerules.operators import changes, coverage, intervals, people, quality, rates, reports
from tablerules.operators.fragments import reconcile_counts
from tablerules.operators.prefix import plan_buckets
from tablerules.plans.common import AS_OF_DATE, Outputs
from tablerules.sources import define_view, load
from tablerules.sources.schemas import SPECS


def booking_total_cost(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Bill per stay: one night at the room type's rate plus every charge line."""
    t = {n: load(spark, data_dir, n) for n in ("booking", "guest", "room", "room_type", "charge")}
    bill = reports.booking_totals(t["booking"], t["guest"], t["room"], t["room_type"], t["charge"])
    return Outputs(spark, "booking_total_cost", out_dir).save(bill, "bills")


def bookings_without_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with no charge line at all, for billing follow-up."""
    return reports.without_children(
        load(spark, data_dir, "booking").select("booking_id", "guest_id", "room_id"),
        load(spark, data_dir, "charge"), "booking_id")


def distinct_high_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (guest name, description, cost) of charges above 30.00."""
    return reports.high_charges(load(spark, data_dir, "charge"), load(spark, data_dir, "booking"),
                                load(spark, data_dir, "guest"), "30.00")


def booking_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each billed stay still owes: its bill less the payments made for it."""
    t = {n: load(spark, data_dir, n)
         for n in ("booking", "guest", "room", "room_type", "charge", "payment")}
    bills = reports.booking_totals(t["booking"], t["guest"], t["room"], t["room_type"],
                                   t["charge"])
    return reports.balances(bills, t["payment"])


def guest_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest: stay requests, nights, and the bills, payments and balance of their
    billed stays, by guest id."""
    t = {n: load(spark, data_dir, n)
         for n in ("booking", "guest", "room", "room_type", "charge", "payment")}
    return (reports.guest_summary(t["booking"], t["guest"], t["room"], t["room_type"],
                                  t["charge"], t["payment"])
            .orderBy("guest_id"))


def monthly_revenue(spark: SparkSession, data_dir: str, view: str = "hotel_revenue_per_month"
                    ) -> DataFrame:
    """Payments per calendar month, published as the named view ``view``."""
    return define_view(reports.monthly_revenue(load(spark, data_dir, "payment")), view)


def free_rooms(rooms: DataFrame, bookings: DataFrame, as_of=AS_OF_DATE) -> DataFrame:
    """Rooms set to 'Available' when any of ``bookings`` in them checked out before
    ``as_of``; a NULL status, or one already exactly 'Available', stays."""
    st = F.col("status")
    return changes.update_from(
        rooms, bookings, "room_id", "room_id",
        source_where=F.col("check_out") < F.lit(as_of),
        where=st.isNotNull() & (st != "Available"),
        assignments={"status": F.lit("Available")})


def free_rooms_after_checkout(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """The room table with rooms freed by past check-outs, written as a new snapshot."""
    rooms = free_rooms(load(spark, data_dir, "room"), load(spark, data_dir, "booking"))
    return Outputs(spark, "free_rooms_after_checkout", out_dir).save(rooms, "room")


def overlapping_booking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of stays in one room whose date ranges overlap."""
    return intervals.overlap_pairs(load(spark, data_dir, "booking"))


def _admission_outputs(out: Outputs, requests: DataFrame, decisions: DataFrame
                       ) -> DataFrame:
    """Write decisions, the accepted rows and the quarantine; return the decisions."""
    decided = out.save(decisions, "decisions")
    out.save(requests.join(decided.where("accepted").select("booking_id"), "booking_id",
                           "left_semi"), "accepted")
    out.save(decided.where(~F.col("accepted"))
             .select("booking_id", "room_id", "conflict_booking_id"), "quarantine")
    return decided


def admit_bookings_no_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Admit stay requests in booking-id order, rejecting any that overlaps an
    already admitted stay of its room. Rejected requests block nothing."""
    bookings = load(spark, data_dir, "booking")
    decisions = intervals.admit_intervals(bookings)
    return _admission_outputs(Outputs(spark, "admit_bookings_no_overlap", out_dir),
                              bookings, decisions)


def admit_new_requests(spark: SparkSession, stored: DataFrame, requests: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Admit a batch of new requests against stored stays, first come first served
    within the batch. Accepted requests are appended to the stored stays."""
    out = Outputs(spark, "admit_new_requests", out_dir)
    decisions = intervals.admit_intervals(requests, existing=stored)
    decided = _admission_outputs(out, requests, decisions)
    accepted = spark.read.parquet(out.path("accepted"))
    out.save(changes.append_rows(stored, accepted), "stays")
    return decided


def admit_stay_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Admit arriving stay requests in order of their arrival time against the stored stays.

    Accepted requests are appended to the stored stays as ``Booked``, under new booking ids
    after the largest stored one; rejected ones go to quarantine with what they conflict with.
    """
    out = Outputs(spark, "admit_stay_requests", out_dir)
    stored = load(spark, data_dir, "booking")
    requests = load(spark, data_dir, "stay_request").distinct().withColumn(
        "_at", F.unix_micros(F.col("requested_at").cast("timestamp")))
    decided = out.save(intervals.decide_requests(
        requests, stored, id_col="request_id", order="_at", existing_id="booking_id").select(
        "request_id", "room_id", "accepted", F.col("by_stored").alias("conflict_booking_id"),
        F.col("by_request").alias("conflict_request_id")), "decisions")
    accepted = requests.join(decided.where("accepted").select("request_id"), "request_id", "left_semi")
    keyed = changes.assign_keys(accepted, stored, "booking_id", ["_at", "request_id"],
                                plan_buckets(accepted, None, "_at")).withColumn("status", F.lit("Booked"))
    out.save(changes.append_rows(stored, keyed.select(*stored.columns)), "stays")
    out.save(decided.where(~F.col("accepted")), "quarantine")
    return decided


def guard_stay_updates(spark: SparkSession, bookings: DataFrame, is_update, new_check_out,
                       out_dir: str | None = None) -> DataFrame:
    """Apply check-out changes one at a time in booking-id order, rejecting a change
    that would overlap another stay of its room as it then stands."""
    out = Outputs(spark, "guard_stay_updates", out_dir)
    decisions, _ = intervals.guard_updates(bookings, is_update, new_check_out)
    decided = out.save(decisions, "decisions")
    out.save(intervals.apply_end_changes(bookings, decided), "booking")
    return decided


def stays_nightly_close(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of=AS_OF_DATE) -> DataFrame:
    """End-to-end stays run: admit requests without double booking, free rooms from
    admitted stays, bill admitted stays and publish monthly revenue."""
    out = Outputs(spark, "stays_nightly_close", out_dir)
    t = {n: load(spark, data_dir, n)
         for n in ("booking", "guest", "room", "room_type", "charge", "payment")}
    _admission_outputs(out, t["booking"], intervals.admit_intervals(t["booking"]))
    admitted = spark.read.parquet(out.path("accepted"))
    out.save(free_rooms(t["room"], admitted, as_of), "room")
    bills = out.save(reports.booking_totals(admitted, t["guest"], t["room"], t["room_type"],
                                            t["charge"]), "bills")
    define_view(reports.monthly_revenue(t["payment"]), "hotel_revenue_per_month")
    return bills


def stays_occupancy_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Occupancy per room type and month over the stays the hotel admits.

    Requests are first admitted without double booking (as in
    :func:`admit_bookings_no_overlap`), so a room never counts a night twice; the
    admitted stays are then split by calendar month and summed per room type.
    """
    out = Outputs(spark, "stays_occupancy_by_month", out_dir)
    t = {n: load(spark, data_dir, n) for n in ("booking", "room", "room_type")}
    _admission_outputs(out, t["booking"], intervals.admit_intervals(t["booking"]))
    admitted = spark.read.parquet(out.path("accepted"))
    occupancy = reports.occupancy_by_month(admitted, t["room"], t["room_type"])
    return out.save(occupancy, "occupancy").orderBy("room_type_id", "month")


def overlap_conflict_report(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Stay requests and double-booking rejections per room and month of check-in,
    by room and month: where and when requests collide with admitted stays."""
    out = Outputs(spark, "overlap_conflict_report", out_dir)
    bookings = load(spark, data_dir, "booking")
    decided = _admission_outputs(out, bookings, intervals.admit_intervals(bookings))
    report = reports.rejections_by_month(decided, bookings)
    return out.save(report, "conflicts").orderBy("room_id", F.col("month").asc_nulls_last())


def _quarantine(out: Outputs, table: DataFrame, rules: list[Rule], key: str,
                accepted_name: str | None = "accepted") -> DataFrame:
    accepted, rejected = quality.validate(table, rules)
    rejected = out.save(rejected.select(key, "violations"), "quarantine")
    if accepted_name:
        out.save(table.join(rejected.select(key), key, "left_anti"), accepted_name)
    return rejected


def booking_rules(guests: DataFrame, rooms: DataFrame) -> list[Rule]:
    """Declared rules of a stay request."""
    return [
        ForeignKey("guest_fk", ("guest_id",), guests, ("guest_id",), null_fails=True),
        ForeignKey("room_fk", ("room_id",), rooms, ("room_id",), null_fails=True),
        NotNull("dates_required", "check_in"),
        NotNull("dates_required", "check_out"),
        MaxLength("status_length", "status", 20),
    ]


def validate_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Quarantine stay requests that break a declared rule, with every broken rule."""
    rules = booking_rules(load(spark, data_dir, "guest"), load(spark, data_dir, "room"))
    return _quarantine(Outputs(spark, "validate_bookings", out_dir),
                       load(spark, data_dir, "booking"), rules, "booking_id")


def charge_rules(bookings: DataFrame) -> list[Rule]:
    """Declared rules of a charge line."""
    return [
        ForeignKey("booking_fk", ("booking_id",), bookings, ("booking_id",), null_fails=True),
        NotNull("description_required", "description"),
        MaxLength("description_length", "description", 100),
        NotNull("cost_required", "cost"),
        FitsDecimal("cost_fits", "cost", 10, 2),
    ]


def validate_charges(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Quarantine charge lines that break a declared rule, with every broken rule."""
    rules = charge_rules(load(spark, data_dir, "booking"))
    return _quarantine(Outputs(spark, "validate_charges", out_dir),
                       load(spark, data_dir, "charge"), rules, "charge_id")


def guest_rules() -> list[Rule]:
    """Declared required fields and text lengths of a guest."""
    lengths = SPECS["guest"].max_length
    return [
        NotNull("name_required", "full_name"),
        MaxLength("name_length", "full_name", lengths["full_name"]),
        MaxLength("phone_length", "phone", lengths["phone"]),
        MaxLength("email_length", "email", lengths["email"]),
        MaxLength("national_id_length", "national_id", lengths["national_id"]),
    ]


def validate_guests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Quarantine guest records breaking a required field or a text length."""
    return _quarantine(Outputs(spark, "validate_guests", out_dir),
                       load(spark, data_dir, "guest"), guest_rules(), "guest_id",
                       accepted_name=None)


def stays_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared rule across the stay tables, zero counts included."""
    t = {n: load(spark, data_dir, n)
         for n in ("room_type", "room", "guest", "booking", "charge", "payment")}
    per_table = {
        "room": [ForeignKey("room_type_fk", ("room_type_id",), t["room_type"])],
        "booking": [ForeignKey("guest_fk", ("guest_id",), t["guest"]),
                    ForeignKey("room_fk", ("room_id",), t["room"]),
                    MaxLength("status_length", "status", 20)],
        "charge": [ForeignKey("booking_fk", ("booking_id",), t["booking"]),
                   MaxLength("description_length", "description", 100)],
        "payment": [ForeignKey("booking_fk", ("booking_id",), t["booking"]),
                    MaxLength("method_length", "method", 50)],
        "guest": [MaxLength("name_length", "full_name", 100)],
    }
    parts = [quality.violation_summary(t[name], rules)
             .select(F.lit(name).alias("table_name"), "rule",
                     F.col("violations").cast("long").alias("violations"))
             for name, rules in per_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_new_keys(resubmitted: DataFrame, stored: DataFrame) -> DataFrame:
    """New gapless booking ids after the largest stored one, in (check-in, room,
    original id) order: ``(booking_id, new_booking_id)``."""
    days = resubmitted.withColumn("_day", F.unix_date("check_in"))
    bucket = plan_buckets(days, None, "_day")
    keyed = changes.assign_keys(days, stored, "booking_id", ["_day", "room_id", "booking_id"],
                                bucket, out="new_booking_id")
    return keyed.select("booking_id", "new_booking_id")


def fill_status_defaults(batches: list[DataFrame]) -> DataFrame:
    """Shape each submitted batch to the booking table, filling the declared default
    status where the column was omitted: ``(booking_id, status)``."""
    shaped = [changes.with_defaults(b, SPECS["booking"]) for b in batches]
    out = shaped[0]
    for s in shaped[1:]:
        out = out.unionByName(s)
    return out.select("booking_id", "status")


def delete_booking_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           status: str = "Cancelled") -> DataFrame:
    """Purge bookings whose status is exactly ``status`` with their charges and
    payments; report rows before, deleted and after per table."""
    t = {n: load(spark, data_dir, n) for n in ("booking", "charge", "payment")}
    out = Outputs(spark, "delete_booking_cascade", out_dir)
    after_b, after_children, _ = changes.delete_cascade(
        t["booking"], "booking_id", F.col("status") == status,
        {"charge": (t["charge"], "booking_id"), "payment": (t["payment"], "booking_id")})
    written = {"booking": out.save(after_b, "booking")}
    for name, df in after_children.items():
        written[name] = out.save(df, name)
    before = reconcile_counts({n: t[n] for n in ("booking", "charge", "payment")})
    after = reconcile_counts(written).withColumnRenamed("row_count", "_after")
    return (before.join(after, "table_name")
            .select("table_name", F.col("row_count").alias("rows_before"),
                    (F.col("row_count") - F.col("_after")).alias("rows_deleted"),
                    F.col("_after").alias("rows_after")))


def blocked_guest_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests a purge of contact-less guests cannot remove, because stays or
    prescriptions still refer to them, with the number of referring rows."""
    guests = load(spark, data_dir, "guest")
    bookings = load(spark, data_dir, "booking")
    meds = load(spark, data_dir, "patient_med").distinct()
    asked = F.col("phone").isNull() & F.col("email").isNull()
    out = changes.blocked_deletes(guests, "guest_id", asked,
                                  {"booking": (bookings, "guest_id"),
                                   "prescription": (meds, "patient_id")})
    return out.select("guest_id", "booking_refs", "prescription_refs")


def rate_calendar_bill(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Bill per stay that charges each night at the rate of its date, plus all charge lines."""
    t = [load(spark, data_dir, n)
         for n in ("booking", "guest", "room", "room_type", "room_rate", "charge")]
    return Outputs(spark, "rate_calendar_bill", out_dir).save(rates.dated_bills(*t), "bills")


def room_free_windows(spark: SparkSession, data_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    """Every span of free nights of each room from ``as_of`` on. Status is ignored, so a
    cancelled stay still takes its nights, as it does when requests are admitted."""
    rooms = load(spark, data_dir, "room").select("room_id", "room_type_id")
    windows = coverage.free_windows(load(spark, data_dir, "booking"), rooms, "room_id",
                                    "check_in", "check_out", as_of)
    return windows.join(rooms, "room_id").select("room_id", "room_type_id", "free_from",
                                                 "free_until")


def merge_duplicate_guests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Merge guests that share a national id and repoint their stays, purchases and
    prescriptions. Writes the four tables and which record went into which."""
    out = Outputs(spark, "merge_duplicate_guests", out_dir)
    guests = load(spark, data_dir, "guest")
    persons = out.save(people.survivors(guests), "persons")
    out.save(persons.where(F.col("guest_id") != F.col("survivor_id")), "merges")
    merged = people.merged_people(guests, persons)
    out.save(merged.select(*guests.columns), "guest")
    counts = {"booking": ("guest_id", "booking_count"),
              "service_booking": ("guest_id", "purchase_count"),
              "patient_med": ("patient_id", "prescription_count")}
    for table, (column, count) in counts.items():
        rows = load(spark, data_dir, table)
        out.save(people.repoint(rows, persons, column), table)
        merged = merged.join(people.references(rows, persons, column, count), "guest_id", "left")
    return out.save(merged.fillna(0, [count for _, count in counts.values()])
                    .select(*guests.columns, "merged_records",
                            *[count for _, count in counts.values()]), "summary")


def check_folios(bookings: DataFrame, charges: DataFrame, payments: DataFrame,
                 guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rules that each stay breaks together with its charges and payments:
    ``(booking_id, row_count, failed_rules)``. One partial aggregate over all three tables."""
    parts = [
        (bookings, [ForeignKey("guest_fk", ("guest_id",), guests, null_fails=True),
                    ForeignKey("room_fk", ("room_id",), rooms, null_fails=True),
                    MaxLength("status_length", "status", 20)]),
        (charges, [MaxLength("description_length", "description", 100)]),
        (payments, [MaxLength("method_length", "method", 50)]),
    ]
    names = [r.name for _, rules in parts for r in rules]
    rows = None
    for table, rules in parts:
        checked = quality.with_violations(table, rules, "_broken").select(
            "booking_id", F.lit(table is bookings).alias("_stay"),
            *[F.array_contains("_broken", n).alias(n) for n in names])
        rows = checked if rows is None else rows.unionByName(checked)
    per_stay = rows.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("row_count"), (~F.max("_stay")).alias("booking_fk"),
        *[F.max(n).alias(n) for n in names])
    failed = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n))
                                       for n in sorted(["booking_fk", *names])]))
    return per_stay.select("booking_id", "row_count", failed.alias("failed_rules"))


def load_stay_folios(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Load stays with their charges and payments, each whole or not at all.

    Stays that break no other rule are admitted in booking-id order; one that overlaps an
    admitted stay of its room is refused with a message and blocks nothing. Accepted rows go
    to new tables, and every row of a refused stay to a quarantine table with the reasons.
    """
    out = Outputs(spark, "load_stay_folios", out_dir)
    t = {n: load(spark, data_dir, n) for n in ("booking", "charge", "payment", "guest", "room")}
    checked = out.save(check_folios(*t.values()), "checked")
    sound = checked.where(F.size("failed_rules") == 0).select("booking_id")
    refused = (intervals.admit_intervals(t["booking"].join(sound, "booking_id", "left_semi"))
               .where(~F.col("accepted")).select("booking_id", "room_id"))
    taken = F.col("room_id").isNotNull()
    decided = out.save(checked.join(refused, "booking_id", "left").select(
        "booking_id", ((F.size("failed_rules") == 0) & ~taken).alias("accepted"), "row_count",
        F.when(taken, F.array(F.lit("room_free"))).otherwise(F.col("failed_rules"))
        .alias("failed_rules"),
        F.when(taken, F.format_string("Room %d is already booked for these dates.", "room_id"))
        .alias("message")), "decisions")
    for table in ("booking", "charge", "payment"):
        rows = t[table].join(decided.select("booking_id", "accepted", "failed_rules", "message"),
                             "booking_id")
        out.save(rows.where("accepted").select(*t[table].columns), table)
        out.save(rows.where(~F.col("accepted")).drop("accepted"), f"quarantine_{table}")
    return decided
