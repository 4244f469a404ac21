"""Reports over the stays, catalogue and prescription tables.

Aggregates are pushed below joins where the join keys are unique (charges are
summed per booking before the booking is joined to its guest and room), filters
are written before joins so they reach the Parquet scans, and sorts come last.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def booking_totals(bookings: DataFrame, guests: DataFrame, rooms: DataFrame,
                   room_types: DataFrame, charges: DataFrame) -> DataFrame:
    """Bill per stay: one night at the room type's rate plus all its charge lines.

    ``(booking_id, full_name, type_name, total_cost)`` for bookings whose guest, room
    and room type exist. Charge lines are summed per booking first (a partial
    aggregate), so the joins see one row per booking instead of one per line.
    """
    sums = charges.groupBy("booking_id").agg(F.sum("cost").alias("_charges"))
    bill = (bookings.select("booking_id", "guest_id", "room_id")
            .join(sums, "booking_id", "left")
            .join(guests.select("guest_id", "full_name"), "guest_id")
            .join(rooms.select("room_id", "room_type_id"), "room_id")
            .join(room_types.select("room_type_id", "type_name", "price_per_night"),
                  "room_type_id"))
    total = (F.col("price_per_night") + F.coalesce(F.col("_charges"), F.lit(0)))
    return bill.select("booking_id", "full_name", "type_name",
                       total.cast("decimal(21,2)").alias("total_cost"))


def balances(bills: DataFrame, payments: DataFrame, amount: str = "amount") -> DataFrame:
    """``(booking_id, full_name, total_cost, paid, balance)``: each bill against the
    sum of its payments (refunds are negative payments); a stay without payments has
    paid 0. Payments are summed per booking before the join, and payments of stays
    without a bill are left out."""
    paid = payments.groupBy("booking_id").agg(F.sum(amount).alias("_paid"))
    paid_or_zero = F.coalesce(F.col("_paid"), F.lit(0))
    return (bills.join(paid, "booking_id", "left")
            .select("booking_id", "full_name", "total_cost",
                    paid_or_zero.cast("decimal(20,2)").alias("paid"),
                    (F.col("total_cost") - paid_or_zero).cast("decimal(22,2)").alias("balance")))


def guest_summary(bookings: DataFrame, guests: DataFrame, rooms: DataFrame,
                  room_types: DataFrame, charges: DataFrame, payments: DataFrame,
                  start: str = "check_in", end: str = "check_out") -> DataFrame:
    """``(guest_id, full_name, stays, nights, billed, paid, balance)`` per guest.

    ``stays`` counts the guest's stay requests and ``nights`` their positive lengths.
    ``billed``, ``paid`` and ``balance`` cover the stays that have a bill (their room
    and room type exist), with the bill of :func:`booking_totals` and the payments
    of :func:`balances`; they are NULL when no stay has a bill. Guests without a
    stay, and stays of unknown guests, are absent.

    One pass over the stays: charges and payments are summed per stay, rooms and
    room types joined, and everything summed per guest before the one guest join,
    so a guest holding a large share of all stays is a partial aggregate, never a
    skewed join.
    """
    charged = charges.groupBy("booking_id").agg(F.sum("cost").alias("_charges"))
    paid = payments.groupBy("booking_id").agg(F.sum("amount").alias("_paid"))
    rate = (rooms.select("room_id", "room_type_id")
            .join(room_types.select("room_type_id", "price_per_night"), "room_type_id")
            .select("room_id", "price_per_night"))
    nights = F.greatest(F.datediff(F.col(end), F.col(start)), F.lit(0))
    bill = F.col("price_per_night") + F.coalesce(F.col("_charges"), F.lit(0))
    settled = F.when(F.col("price_per_night").isNotNull(),
                     F.coalesce(F.col("_paid"), F.lit(0)))
    per_stay = (bookings.select("booking_id", "guest_id", "room_id", nights.alias("_nights"))
                .join(charged, "booking_id", "left")
                .join(paid, "booking_id", "left")
                .join(rate, "room_id", "left")
                .select("guest_id", "_nights", bill.alias("_bill"), settled.alias("_settled")))
    per_guest = (per_stay.groupBy("guest_id")
                 .agg(F.count(F.lit(1)).alias("stays"),
                      F.coalesce(F.sum("_nights"), F.lit(0)).cast("long").alias("nights"),
                      F.sum("_bill").cast("decimal(22,2)").alias("billed"),
                      F.sum("_settled").cast("decimal(22,2)").alias("paid"),
                      F.sum(F.col("_bill") - F.col("_settled")).cast("decimal(23,2)")
                      .alias("balance")))
    return (per_guest.join(guests.select("guest_id", "full_name"), "guest_id")
            .select("guest_id", "full_name", "stays", "nights", "billed", "paid", "balance"))


def monthly_revenue(payments: DataFrame, date_col: str = "payment_date",
                    amount: str = "amount") -> DataFrame:
    """``(month, total_revenue)`` per calendar month holding a payment, by month."""
    return (payments.groupBy(F.trunc(F.col(date_col), "month").alias("month"))
            .agg(F.sum(amount).cast("decimal(20,2)").alias("total_revenue"))
            .orderBy("month"))


def occupancy_by_month(stays: DataFrame, rooms: DataFrame, room_types: DataFrame,
                       start: str = "check_in", end: str = "check_out") -> DataFrame:
    """Nights occupied per room type and calendar month.

    ``(room_type_id, type_name, month, stays, occupied_nights, room_nights,
    occupancy_pct)``: a stay ``[start, end)`` adds to every month it touches the
    nights that fall in that month, so a stay across a month end is split between
    the two. ``stays`` counts the stays touching the month, ``room_nights`` is the
    number of rooms of the type times the days of the month, and ``occupancy_pct``
    is occupied over available nights in percent, rounded half up to two places.
    Stays without a positive length, or whose room or room type is unknown, add
    nothing; months without a stay are absent.

    Each stay becomes one row per month it touches (a handful even for long stays),
    and nights are summed per room and month before the room join, so the join and
    the final aggregate see at most one row per room-month however busy the room.
    """
    month = F.col("month")
    first_month = F.trunc(F.col(start), "month")
    last_month = F.trunc(F.date_sub(F.col(end), 1), "month")
    per_month = (stays.where(F.col(end) > F.col(start))
                 .select("room_id", start, end,
                         F.explode(F.sequence(first_month, last_month,
                                              F.expr("INTERVAL 1 MONTH"))).alias("month")))
    nights = F.datediff(F.least(F.col(end), F.add_months(month, 1)),
                        F.greatest(F.col(start), month))
    per_room = (per_month.groupBy("room_id", "month")
                .agg(F.count(F.lit(1)).alias("_stays"), F.sum(nights).alias("_nights")))
    types = rooms.select("room_id", "room_type_id")
    rooms_per_type = (rooms.groupBy("room_type_id")
                      .agg(F.count(F.lit(1)).alias("_rooms")))
    per_type = (per_room.join(types, "room_id")
                .groupBy("room_type_id", "month")
                .agg(F.sum("_stays").alias("stays"), F.sum("_nights").alias("occupied_nights"))
                .join(rooms_per_type, "room_type_id")
                .join(room_types.select("room_type_id", "type_name"), "room_type_id"))
    room_nights = F.col("_rooms") * F.dayofmonth(F.last_day(month))
    # Percent to two places, rounded half up in integer arithmetic so it is exact.
    pct = F.expr("CAST(((occupied_nights * 20000 + room_nights) div (2 * room_nights)) / 100"
                 " AS DECIMAL(7,2))")
    return (per_type
            .select("room_type_id", "type_name", "month", "stays", "occupied_nights",
                    room_nights.cast("long").alias("room_nights"))
            .withColumn("occupancy_pct", pct))


def rejections_by_month(decisions: DataFrame, requests: DataFrame, id_col: str = "booking_id",
                        key: str = "room_id", start: str = "check_in") -> DataFrame:
    """``(room_id, month, requests, rejected)``: admission requests per room and
    month of their start, and how many were turned away as double bookings.

    ``decisions`` holds one row per request (``accepted`` true or false); the month
    is taken from the request row. The counts are partial aggregates per room and
    month, so a busy room is no hot group.
    """
    months = requests.select(id_col, F.trunc(F.col(start), "month").alias("month"))
    return (decisions.select(id_col, key, "accepted").join(months, id_col)
            .groupBy(key, "month")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~F.col("accepted")).alias("rejected")))


def high_charges(charges: DataFrame, bookings: DataFrame, guests: DataFrame,
                 above: str = "30.00") -> DataFrame:
    """Distinct ``(full_name, description, cost)`` of charges strictly above ``above``."""
    return (charges.where(F.col("cost") > F.lit(above).cast("decimal(10,2)"))
            .select("booking_id", "description", "cost")
            .join(bookings.select("booking_id", "guest_id"), "booking_id")
            .join(guests.select("guest_id", "full_name"), "guest_id")
            .select("full_name", "description", "cost")
            .distinct())


def without_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Parent rows that no child row refers to (NOT EXISTS as an anti join)."""
    return parents.join(children.select(key), key, "left_anti")


def totals_by_type(catalogue: DataFrame, type_col: str = "service_type",
                   measure: str = "price", sort: bool = True) -> DataFrame:
    """``(service_type, service_count, total_price)`` per type exactly as stored."""
    out = (catalogue.groupBy(type_col)
           .agg(F.count(F.lit(1)).alias("service_count"),
                F.sum(measure).cast("decimal(20,2)").alias("total_price")))
    return out.orderBy(F.col(type_col).asc_nulls_last()) if sort else out


def global_stats(df: DataFrame, measure: str = "price") -> DataFrame:
    """One row: ``(row_count, total_price, max_price)`` over all rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.sum(measure).cast("decimal(20,2)").alias("total_price"),
                  F.max(measure).alias("max_price"))


def purchases_of(services: DataFrame, purchases: DataFrame, guests: DataFrame,
                 ids: list[int]) -> DataFrame:
    """Purchases of the chosen services with the buyer's name, by purchase date.

    The id list filters the catalogue, and the optimizer carries it across the join
    to the purchases scan. Exact repeated purchase rows count once.
    """
    chosen = services.where(F.col("service_id").isin(ids)).select("service_id", "service_name")
    bought = purchases.where(F.col("service_id").isin(ids)).distinct()
    return (chosen.join(bought, "service_id")
            .join(guests.select("guest_id", F.col("full_name").alias("guest_name")), "guest_id")
            .select("service_booking_id", "service_id", "service_name", "guest_name",
                    "booking_date")
            .orderBy(F.col("booking_date").asc_nulls_last(), "service_booking_id"))


def purchases_by_month(purchases: DataFrame, id_col: str = "service_booking_id",
                       key: str = "service_id", when: str = "booking_date",
                       amount: str = "amount") -> DataFrame:
    """``(service_id, month, purchases, total_amount)`` per service and calendar month
    of purchase, exact repeated purchase rows counted once.

    Repeats share their id, so only the id and the reported columns are compared
    when removing them (a narrow shuffle), and the counts are partial aggregates, so
    a service holding a large share of all purchases is no hot group.
    """
    rows = purchases.select(id_col, key, when, amount).distinct()
    return (rows.groupBy(key, F.trunc(F.to_date(F.col(when)), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(amount).cast("decimal(20,2)").alias("total_amount")))


def census(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, ordered by name."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name.lower()).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


def row_budget(parts: list[DataFrame], budget: int) -> DataFrame:
    """One row: the rows of all ``parts`` together against ``budget``."""
    counts = [df.agg(F.count(F.lit(1)).alias("n")) for df in parts]
    total = reduce(DataFrame.unionByName, counts).agg(F.sum("n").cast("long").alias("main_rows"))
    return total.select("main_rows", F.lit(budget).cast("long").alias("budget"),
                        (F.col("main_rows") <= budget).alias("within_budget"))


def recent_spend(purchases: DataFrame, days: int = 10, as_of: dt.datetime | None = None) -> DataFrame:
    """For each purchase up to ``as_of`` (the present moment when none is given), the number
    and amount of its guest's purchases in the ``days`` days up to it, itself included.

    Purchases without a guest or a date are left out; exact repeated rows count once. Time is
    cut into periods of twice ``days`` and a purchase is listed in its own and, from the second
    half on, in the next one, so each window looks into one period and even a guest with most of
    the purchases is split.
    """
    moment = F.localtimestamp() if as_of is None else F.lit(as_of)
    span = days * 86_400_000_000
    at = F.unix_micros(F.col("booking_date").cast("timestamp"))
    own, last = F.floor(at / (2 * span)), F.floor((at + span) / (2 * span))
    rows = purchases.where(F.col("guest_id").isNotNull() & (F.col("booking_date") <= moment))
    listed = (rows.withColumn("_period", F.explode(F.sequence(own, last)))
              .repartition("guest_id", "_period").withColumn("_at", at))
    # Repeats follow each other in the order that the windows need, so the same sort finds them.
    whole_row = [c for c in purchases.columns if c != "guest_id"]
    repeats = Window.partitionBy("guest_id", "_period", "_at", *whole_row).orderBy("_at")
    once = listed.withColumn("_copy", F.row_number().over(repeats)).where(F.col("_copy") == 1)

    by_time = Window.partitionBy("guest_id", "_period").orderBy("_at")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, 0)
    too_old = by_time.rangeBetween(Window.unboundedPreceding, -span - 1)

    def recent(total: Column) -> Column:
        return total.over(so_far) - F.coalesce(total.over(too_old), F.lit(0))
    return (once.withColumn("recent_count", recent(F.count(F.lit(1))))
            .withColumn("recent_spend", recent(F.sum(F.coalesce("amount", F.lit(0)))).cast("decimal(20,2)"))
            .where(F.col("_period") == own)
            .select("service_booking_id", "guest_id", "booking_date", "recent_count", "recent_spend"))
