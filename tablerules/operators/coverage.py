"""Days covered by spans of dates, per key: how many spans run at once, and for how long.

Spans are first reduced to one row per key and day on which something starts or ends.
That is a partial aggregate, so a key that holds a third of all spans still leaves no
more rows than the calendar has days, and the ordered scan over them stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_per_day(spans: DataFrame, keys: list[str], first: Column, after: Column,
                    amount: Column | None = None) -> DataFrame:
    """``(keys, day, started, active, amount)`` for each day on which a span starts or has
    just ended: the spans that start, and the number and summed ``amount`` of those running
    from that day on.

    A span runs from ``first`` up to, not including, ``after``; a NULL ``after`` never ends.
    """
    amount = F.lit(0) if amount is None else amount
    s = spans.select(*keys, first.alias("_first"), after.alias("_after"), amount.alias("_amount"))
    opened = s.select(*keys, F.col("_first").alias("day"), F.lit(1).alias("started"),
                      F.lit(1).alias("_n"), "_amount")
    closed = s.where(F.col("_after").isNotNull()).select(
        *keys, F.col("_after").alias("day"), F.lit(0).alias("started"), F.lit(-1).alias("_n"),
        (-F.col("_amount")).alias("_amount"))
    days = opened.unionByName(closed).groupBy(*keys, "day").agg(
        F.sum("started").alias("started"), F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount"))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(*keys, "day", "started", F.sum("_n").over(so_far).alias("active"),
                       F.sum("_amount").over(so_far).alias("amount"))


def courses(spans: DataFrame, keys: list[str], first: str, last: str, amount: str) -> DataFrame:
    """Longest runs of consecutive days with at least one running span:
    ``(keys, first, last, spans, peak)``.

    Both dates belong to a span; ``last`` is NULL for one that never ends. ``spans`` counts
    those of the run and ``peak`` is the largest sum of ``amount`` on one day (NULL counts 0).
    """
    days = running_per_day(spans, keys, F.col(first), F.date_add(F.col(last), 1),
                           F.coalesce(F.col(amount), F.lit(0)))
    in_order = Window.partitionBy(*keys).orderBy("day")
    opens = F.when(F.coalesce(F.lag("active").over(in_order), F.lit(0)) == 0, 1).otherwise(0)
    days = days.withColumn("_opens", opens).withColumn("_course", F.sum("_opens").over(in_order))
    return (days.groupBy(*keys, "_course")
            .agg(F.min("day").alias(first),
                 F.max(F.when(F.col("active") == 0, F.date_sub("day", 1))).alias(last),
                 F.sum("started").alias("spans"), F.max("amount").alias("peak"))
            .drop("_course"))


def free_windows(taken: DataFrame, items: DataFrame, key: str, first: str, after: str, as_of
                 ) -> DataFrame:
    """Longest runs of days from ``as_of`` on that no span of an item takes:
    ``(key, free_from, free_until)``, where ``free_until`` is the next taken day or NULL.

    Every row of ``items`` has a last window without an end. Spans that end on or before
    their first day take nothing.
    """
    start = F.lit(as_of)
    ahead = (taken.where((F.col(after) > F.col(first)) & (F.col(after) > start))
             .select(key, F.greatest(first, start).alias("_from"), F.col(after).alias("_to")))
    # An empty span gives every item a day to start from.
    empty = items.select(key, start.alias("_from"), start.alias("_to"))
    days = running_per_day(ahead.join(items.select(key), key, "left_semi").unionByName(empty),
                           [key], F.col("_from"), F.col("_to"))
    in_order = Window.partitionBy(key).orderBy("day")
    free = F.col("active") == 0
    turns = (days.withColumn("_free", free).withColumn("_was", F.lag("_free").over(in_order))
             .where(~F.col("_free").eqNullSafe(F.col("_was"))))
    return (turns.withColumn("free_until", F.lead("day").over(in_order)).where("_free")
            .select(key, F.col("day").alias("free_from"), "free_until"))
