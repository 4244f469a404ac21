"""Shared pieces of the named jobs: parameters and output folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tablerules.session import run_dir
from tablerules.sources.tables import write_and_reload

# The business clock of the data set: stays before it have ended, purchases after it
# lie in the future.
AS_OF_DATE = dt.date(2025, 7, 1)
AS_OF_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)

# The maximum-price rule of the catalogue: its key, threshold and active flag.
PRICE_RULE = ("MAX_SERVICE_PRICE", Decimal("90.00"), "Y")

# Catalogue statuses allowed in fragment A, exactly as written.
SERVICE_STATUSES = ("Active", "Inactive", "Pending")


class Outputs:
    """Where one run of a job writes its tables: ``out_dir`` or a fresh folder in the
    session's workspace."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.root = (out_dir or run_dir(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None
             ) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written table."""
        return write_and_reload(self.spark, df, self.path(name), partition_by)
