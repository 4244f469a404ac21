"""Running aggregates and previous values in a global or per-key order.

A window ordered over a whole table, or over one very hot key, puts every row of
that key in one task. ``plan_buckets`` first measures the heaviest key (one small
aggregate). When it fits one task comfortably, the scans below are plain windows.
Otherwise the ordering value is cut into ranges ("buckets"): a small summary per
(key, bucket) is aggregated and prefix-scanned, each bucket is scanned on its own,
and the summary of all earlier buckets is joined back. No task then holds more than
one bucket of one key, and the summary has one row per (key, bucket).

A ``bucket`` column must be non-decreasing in the order: every row of a bucket
comes after every row of all lower buckets of the same key.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerules.session import workspace

_BK = "_prefix_bucket"

# The column in which ``in_ranges`` names the range of a row.
RANGE = "_prefix_range"

# Rows one task may scan in order before the work is split into ranges.
MAX_TASK_ROWS = 4_000_000
# Rows per range when it is split.
ROWS_PER_BUCKET = 1_000_000


def range_bucket(df: DataFrame, column: str, rows_per_bucket: int) -> Column:
    """Ranges of a numeric ``column`` that hold about ``rows_per_bucket`` rows each.

    The bounds are quantiles, good to a tenth of a range, so skewed values and far-off ones
    fill no range; only a value that is more common than that makes a larger one. They are
    fixed numbers in the plan: every step, and every repeated task, cuts at the same places.
    """
    n = df.select(F.count(column)).first()[0]
    ranges = max(1, math.ceil(n / rows_per_bucket))
    if ranges == 1:
        return F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long")
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(df.select(F.percentile_approx(column, shares, 10 * ranges)).first()[0]))
    # NULLs come first in order, so they form the first range.
    return F.coalesce(_bounds_below(bounds, F.col(column)), F.lit(-1)).cast("long")


def _bounds_below(bounds: list, value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.array(*map(F.lit, bounds))

    def step(at: Column, by: Column) -> Column:
        there = F.try_element_at(table, at + by)
        return F.when(there <= value, at + by).otherwise(at)
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)
    return F.when(value.isNotNull(), found)


def in_ranges(df: DataFrame, order: list[str], rows_per_range: int | None = None) -> DataFrame:
    """Add ``RANGE``: consecutive ranges of ``order`` that hold about ``rows_per_range`` rows
    each (``ROWS_PER_BUCKET``), to be used as the bucket of the scans below.

    Spark's range partitioning picks the bounds from a sample over all ``order`` columns, so
    neither far-off values nor one very common value fill a range. The rows are checkpointed,
    because a later sample could draw other bounds.
    """
    workspace(df.sparkSession)
    ranges = math.ceil(df.count() / (rows_per_range or ROWS_PER_BUCKET))
    return (df.repartitionByRange(max(1, ranges), *order)
            .withColumn(RANGE, F.spark_partition_id()).checkpoint())


def _with_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the summary of their key and range; NULL keys are a key as well."""
    other = summary.withColumnsRenamed({k: f"_prefix_key_{i}" for i, k in enumerate(keys)})
    same = [F.col(k).eqNullSafe(F.col(f"_prefix_key_{i}")) for i, k in enumerate(keys)]
    return rows.join(other, reduce(and_, same), "left").drop(
        *[f"_prefix_key_{i}" for i in range(len(keys))])


def heaviest(df: DataFrame, partition: list[str] | None) -> int:
    """Rows of the largest ``partition`` group; of the whole table without one."""
    if not partition:
        return df.count()
    return (df.groupBy(*partition).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]) or 0


def plan_buckets(df: DataFrame, partition: list[str] | None, column: str,
                 max_task_rows: int | None = None, rows_per_bucket: int | None = None,
                 most: int | None = None) -> Column | None:
    """``None`` when the largest ``partition`` group (the whole table without one) has
    at most ``max_task_rows`` rows (default ``MAX_TASK_ROWS``); otherwise range
    buckets of ``column`` of about ``rows_per_bucket`` rows (``ROWS_PER_BUCKET``). ``most`` is
    the size of that group, if known."""
    max_task_rows = MAX_TASK_ROWS if max_task_rows is None else max_task_rows
    rows_per_bucket = ROWS_PER_BUCKET if rows_per_bucket is None else rows_per_bucket
    if (heaviest(df, partition) if most is None else most) <= max_task_rows:
        return None
    return range_bucket(df, column, rows_per_bucket)


def _agg(how: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[how](c)


def _combine(how: str, earlier: Column, inside: Column) -> Column:
    if how in ("sum", "count"):
        return (F.when(earlier.isNull() & inside.isNull(), F.lit(None))
                .otherwise(F.coalesce(earlier, F.lit(0)) + F.coalesce(inside, F.lit(0))))
    if how == "max":
        return F.greatest(earlier, inside)
    return F.least(earlier, inside)


def running(df: DataFrame, value: Column | list[Column], how: str, out: str | list[str],
            order: list[str], bucket: Column | str | None, partition: list[str] | None = None,
            inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``how`` (sum, count, max, min) of ``value`` over rows
    ordered by ``order`` within ``partition``, up to and including the current row
    (only earlier rows when ``inclusive`` is false). NULL values are skipped; the
    result is NULL when no value was seen. Lists of values and names are worked out in
    one pass. ``bucket=None`` scans each partition whole; see :func:`plan_buckets`. A bucket
    given by the name of its column lets a later scan of the result use the same shuffle."""
    parts = list(partition or [])
    values = {out: value} if isinstance(out, str) else dict(zip(out, value))
    frame_end = 0 if inclusive else -1
    if bucket is None:
        w = (Window.partitionBy(*parts).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, frame_end))
        return df.withColumns({name: _agg(how, v).over(w) for name, v in values.items()})
    at = bucket if isinstance(bucket, str) else _BK
    b = df if isinstance(bucket, str) else df.withColumn(_BK, bucket)
    b = b.withColumns({f"_prefix_val_{n}": v for n, v in values.items()})
    summary = b.groupBy(*parts, at).agg(
        *[_agg(how, F.col(f"_prefix_val_{n}")).alias(f"_prefix_earlier_{n}") for n in values])
    ws = (Window.partitionBy(*parts).orderBy(at)
          .rowsBetween(Window.unboundedPreceding, -1))
    merge = "sum" if how in ("sum", "count") else how
    summary = summary.withColumns({f"_prefix_earlier_{n}": _agg(merge, F.col(f"_prefix_earlier_{n}")).over(ws)
                                   for n in values})
    # Without keys there is one row for each range of about a million rows.
    b = _with_summary(b, summary if parts else F.broadcast(summary), parts + [at])
    w = (Window.partitionBy(*parts, at).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    b = b.withColumns({f"_prefix_val_{n}": _agg(how, F.col(f"_prefix_val_{n}")).over(w) for n in values})
    b = b.withColumns({n: _combine(how, F.col(f"_prefix_earlier_{n}"), F.col(f"_prefix_val_{n}"))
                       for n in values})
    return b.drop(_BK, *[f"_prefix_{part}_{n}" for part in ("val", "earlier") for n in values])


def previous(df: DataFrame, value: Column, out: str, order: list[str],
             bucket: Column | None, partition: list[str] | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order`` within ``partition``
    (NULL for the first row). In the bucketed form the last value of each
    (key, bucket) comes from a partial aggregate, so a hot key is never gathered
    into one task."""
    parts = list(partition or [])
    if bucket is None:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*parts).orderBy(*order)))
    b = df.withColumn(_BK, bucket).withColumn("_prefix_val", value)
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = (b.groupBy(*parts, _BK)
               .agg(F.max_by(F.col("_prefix_val"), order_struct).alias("_prefix_last")))
    ws = Window.partitionBy(*parts).orderBy(_BK)
    summary = (summary.withColumn("_prefix_before", F.lag("_prefix_last").over(ws))
               .drop("_prefix_last"))
    b = _with_summary(b, summary, parts + [_BK])
    w = Window.partitionBy(*parts, _BK).orderBy(*order)
    rn = F.row_number().over(w)
    b = b.withColumn(out, F.when(rn == 1, F.col("_prefix_before"))
                     .otherwise(F.lag("_prefix_val").over(w)))
    return b.drop(_BK, "_prefix_val", "_prefix_before")


def dense_position(df: DataFrame, out: str, order: list[str], bucket: Column | None
                   ) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` over the whole table with no gaps. In the
    bucketed form per-bucket row counts give the offsets instead of one window."""
    if bucket is None:
        return df.withColumn(out, F.row_number().over(Window.orderBy(*order)))
    b = df.withColumn(_BK, bucket)
    counts = b.groupBy(_BK).agg(F.count(F.lit(1)).alias("_prefix_n"))
    ws = Window.orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_prefix_offset",
                                F.coalesce(F.sum("_prefix_n").over(ws), F.lit(0)))
              .drop("_prefix_n"))
    b = _with_summary(b, counts, [_BK])
    w = Window.partitionBy(_BK).orderBy(*order)
    return (b.withColumn(out, F.col("_prefix_offset") + F.row_number().over(w))
            .drop(_BK, "_prefix_offset"))
