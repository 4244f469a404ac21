"""Stream sources and the small progress log that makes micro-batch writes replayable.

``table_stream`` reads a table's Parquet files under its declared schema: one file or a
folder of part files named after the table, or the files of a landing folder whose names
match ``pattern``.

Jobs that keep a table current write one version per micro-batch under
``<root>/batch_id=<n>`` and then append a progress row naming the version that is
now current. A batch that is replayed after a failure rewrites the same version
folder from the same inputs, so the outcome never depends on how often it ran.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.sources.schemas import SPECS


def table_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table`` in ``folder``. Without a
    ``pattern`` the table must exist; a missing one raises instead of streaming nothing."""
    reader = spark.readStream.schema(SPECS[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    spark.read.schema(SPECS[table].schema).parquet(path)
    return reader.parquet(path + "*")


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other
    error is raised: a storage failure must not look like a fresh start."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


PROGRESS_SCHEMA = ("batch_id long, version long, last_seq long, last_total decimal(20,2), "
                   "pending long, stored long")


class Progress:
    """Append-only log of committed micro-batches of one job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest_before(self, batch_id: int):
        """The newest progress row of a batch before ``batch_id``, or None."""
        log = read_if_written(self.spark, self.path, PROGRESS_SCHEMA)
        if log is None:
            return None
        rows = (log.where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).collect())
        return rows[0] if rows else None

    def commit(self, row: dict) -> None:
        """Log a finished batch: a row with the columns of ``PROGRESS_SCHEMA``."""
        names = [c.split()[0] for c in PROGRESS_SCHEMA.split(", ")]
        (self.spark.createDataFrame([tuple(row[c] for c in names)], PROGRESS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/batch={row['batch_id']}"))
