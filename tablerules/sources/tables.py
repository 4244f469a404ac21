"""Typed scans, table writes and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerules.sources.schemas import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared column types."""


def scan(spark: SparkSession, path: str, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Read a Parquet table under its declared columns.

    With ``strict`` the stored types must equal the declared ones; any missing
    column or other type raises :class:`SchemaMismatch` before a row is read.
    Otherwise columns are cast to the declared types. Only the declared columns
    are selected, so later projections prune the scan further.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in spec.schema.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems and strict:
        raise SchemaMismatch(f"table {spec.name} at {path}: " + "; ".join(problems))
    if problems:
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return df.select(*spec.columns)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Typed scan of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return scan(spark, table_path(data_dir, name), SPECS[name], strict=strict)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Persist ``df`` as Parquet at ``path``.

    ``mode="ignore"`` creates the table only if absent; ``"overwrite"`` replaces
    it; ``"append"`` adds rows. Snapshots are written to new paths, never over a
    table that the same plan reads.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage behind it."""
    write_table(df, path, "overwrite", partition_by)
    out = spark.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for later queries and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
