"""Streaming forms of the stay-admission and purchase rules.

``stream_overlap_guard`` keeps the stays admitted so far as a table cut by month, so a
request arriving in any later micro-batch is checked against every earlier admission. A
batch reads only the months and rooms that its requests touch and writes only the stays it
admits, however long the history of a room is. The rule itself never forgets a stay.
Micro-batches must deliver requests in ascending id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.operators import quality
from tablerules.operators.intervals import admit_intervals
from tablerules.plans.catalogue import purchase_rules
from tablerules.plans.common import Outputs
from tablerules.streaming.sources import read_if_written, table_stream

_DECISIONS = "booking_id long, room_id long, accepted boolean, conflict_booking_id long"
_STAY = ["booking_id", "room_id", "check_in", "check_out"]
_ADMITTED = "booking_id long, room_id long, check_in date, check_out date, batch_id long, month int"


def _by_month(stays: DataFrame) -> DataFrame:
    """``stays`` once for every month they touch, counted from year 0. A stay without a room
    or a date overlaps nothing and is left out."""
    def month(day):
        return F.year(day) * 12 + F.month(day) - 1

    placed = stays.where("room_id is not null and check_in is not null and check_out is not null")
    return placed.withColumn("month", F.explode(F.sequence(
        month(F.least("check_in", "check_out")), month(F.greatest("check_in", "check_out")))))


class _StayKeeper:
    """``foreachBatch`` body that decides the requests of a batch. A batch that runs again
    after a failure sees the admissions of earlier batches only and replaces its own."""

    def __init__(self, spark: SparkSession, out: Outputs):
        self.spark = spark
        self.out = out

    def _stored(self, requests: DataFrame, batch_id: int) -> DataFrame | None:
        """Stays admitted before the batch in the rooms and months of its requests."""
        admitted = read_if_written(self.spark, self.out.path("admitted"), _ADMITTED)
        if admitted is None:
            return None
        touched = _by_month(requests).select("room_id", "month").distinct()
        return (admitted.where(F.col("batch_id") < batch_id)
                .join(touched, ["room_id", "month"], "left_semi")
                .dropDuplicates(["booking_id", "batch_id"]).select(*_STAY))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.select(*_STAY).cache()
        try:
            path = self.out.path(f"decisions/batch_id={batch_id}")
            decided = admit_intervals(requests, self._stored(requests, batch_id))
            decided.write.mode("overwrite").parquet(path)
            accepted = self.spark.read.parquet(path).where("accepted").select("booking_id")
            (_by_month(requests.join(accepted, "booking_id", "left_semi")).hint("rebalance", "month")
             .write.mode("overwrite").partitionBy("month")
             .parquet(self.out.path(f"admitted/batch_id={batch_id}")))
        finally:
            requests.unpersist()


def stream_overlap_guard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Admit arriving stay requests unless they overlap an earlier admitted stay of
    their room; decisions are appended to a Parquet table. Returns the decisions."""
    out = Outputs(spark, "stream_overlap_guard", out_dir)
    stream = source if source is not None else table_stream(spark, data_dir, "booking")
    q = (stream.writeStream.foreachBatch(_StayKeeper(spark, out))
         .option("checkpointLocation", out.path("_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    decided = read_if_written(spark, out.path("decisions"))
    if decided is None:
        return spark.createDataFrame([], _DECISIONS)
    return decided.select("booking_id", "room_id", "accepted", "conflict_booking_id")


def stream_validate_service_bookings(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None,
                                     source: DataFrame | None = None) -> DataFrame:
    """Check arriving purchases against the purchase rules. Each distinct purchase is
    written once, to the accepted table or to the quarantine with its reasons;
    redelivered copies are dropped by streaming de-duplication on the whole row."""
    out = Outputs(spark, "stream_validate_service_bookings", out_dir)
    stream = source if source is not None else table_stream(spark, data_dir, "service_booking")
    checked = quality.with_violations(stream.dropDuplicates(), purchase_rules())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        (batch.where(F.size("violations") == 0).drop("violations")
         .write.mode("overwrite").parquet(out.path(f"accepted/batch_id={batch_id}")))
        (batch.where(F.size("violations") > 0).select("service_booking_id", "violations")
         .write.mode("overwrite").parquet(out.path(f"quarantine/batch_id={batch_id}")))
        batch.unpersist()

    q = (checked.writeStream.foreachBatch(write)
         .option("checkpointLocation", out.path("_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out.path("quarantine")).select("service_booking_id", "violations")
