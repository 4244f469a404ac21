"""Values as they stood at a moment, from an ordered change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerules.operators.prefix import RANGE, in_ranges, running


def latest_change_at(events: DataFrame, changes: DataFrame, key: str, event_time: str,
                     change_time: str, seq: str, columns: list[str],
                     rows_per_range: int | None = None) -> DataFrame:
    """Add ``change`` to ``events``: of the changes to the event's ``key`` made at or before
    its time, the one with the largest ``seq``, as a struct of ``seq`` and ``columns`` (NULL
    when there is none, or without key or time).

    Events and changes are scanned together in time order, cut into ranges of equal size, so
    a key that holds a third of all events is spread over many tasks.
    """
    placed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    image = F.struct(seq, *columns)
    made = changes.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(change_time).alias("_time"), F.lit(0).alias("_kind"),
        image.alias("_change"))
    asked = events.where(placed).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_kind"),
        F.struct(*events.columns).alias("_event"))
    order = ["_time", "_kind"]
    rows = in_ranges(made.unionByName(asked, allowMissingColumns=True), ["_key", *order],
                     rows_per_range)
    rows = running(rows, F.col("_change"), "max", "change", order, F.col(RANGE), ["_key"])
    found = rows.where(F.col("_kind") == 1).select("_event.*", "change")
    return found.unionByName(events.where(~placed), allowMissingColumns=True)
