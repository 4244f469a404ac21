"""Bills that charge each night at the rate of its date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COST = "decimal(20,2)"


def rates_by_month(rates: DataFrame, first_day, last_day) -> DataFrame:
    """The dated rates in force between two days: ``(room_type_id, month, rates)``, with a
    ``(day, rate)`` entry for each day of the month that has one (31 at most).

    Where several rates cover a day, the latest ``valid_from`` decides, then the largest id.
    """
    start = F.greatest("valid_from", F.lit(first_day))
    end = F.least("valid_to", F.lit(last_day))
    daily = (rates.where(start <= end)
             .select("room_type_id", "valid_from", "rate_id", "nightly_rate",
                     F.explode(F.sequence(start, end)).alias("day"))
             .groupBy("room_type_id", "day")
             .agg(F.max_by("nightly_rate", F.struct("valid_from", "rate_id")).alias("rate")))
    return (daily.groupBy("room_type_id", F.trunc("day", "month").alias("month"))
            .agg(F.collect_list(F.struct("day", "rate")).alias("rates")))


def dated_bills(bookings: DataFrame, guests: DataFrame, rooms: DataFrame, room_types: DataFrame,
                rates: DataFrame, charges: DataFrame) -> DataFrame:
    """``(booking_id, full_name, type_name, nights, room_cost, total_cost)`` per stay with a
    known guest, room and room type.

    A stay is split into the months it touches, and each part is joined with that month's
    rates by equality. A night without a dated rate costs the room type's own price.
    """
    first_day, last_day = bookings.agg(F.min("check_in"), F.max("check_out")).first()
    months = rates_by_month(rates, first_day, last_day)
    stays = (bookings.select("booking_id", "guest_id", "room_id", "check_in", "check_out")
             .join(guests.select("guest_id", "full_name"), "guest_id")
             .join(rooms.select("room_id", "room_type_id"), "room_id")
             .join(room_types.select("room_type_id", "type_name", "price_per_night"), "room_type_id"))
    last_night = F.date_sub("check_out", 1)
    touched = F.when(F.col("check_out") > F.col("check_in"),
                     F.sequence(F.trunc("check_in", "month"), F.trunc(last_night, "month"),
                                F.expr("interval 1 month")))
    parts = (stays.withColumn("month", F.explode_outer(touched))
             .join(months, ["room_type_id", "month"], "left")
             .withColumn("_from", F.greatest("check_in", "month"))
             .withColumn("_to", F.least(F.col("check_out"), F.add_months("month", 1)))
             .withColumn("_nights", F.when(F.col("month").isNotNull(), F.datediff("_to", "_from"))
                         .otherwise(0))
             .withColumn("_rated", F.coalesce(
                 F.filter("rates", lambda r: (r.day >= F.col("_from")) & (r.day < F.col("_to"))),
                 F.array().cast("array<struct<day:date,rate:decimal(10,2)>>"))))
    dated = F.aggregate("_rated", F.lit(0).cast(COST), lambda total, r: (total + r.rate).cast(COST))
    plain = (F.col("_nights") - F.size("_rated")) * F.col("price_per_night")
    room_costs = (parts.groupBy("booking_id", "full_name", "type_name")
                  .agg(F.sum("_nights").alias("nights"),
                       F.sum((dated + plain).cast(COST)).cast(COST).alias("room_cost")))
    extras = charges.groupBy("booking_id").agg(F.sum("cost").alias("_extras"))
    return (room_costs.join(extras, "booking_id", "left")
            .select("booking_id", "full_name", "type_name", "nights", "room_cost",
                    (F.col("room_cost") + F.coalesce("_extras", F.lit(0)))
                    .cast("decimal(21,2)").alias("total_cost")))
