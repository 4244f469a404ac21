"""Merging records of one person and repointing the rows that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivors(guests: DataFrame) -> DataFrame:
    """``(guest_id, survivor_id)``: the smallest id among the guests with the same
    ``national_id``. A missing or blank one makes a guest a person alone."""
    known = guests.select("guest_id", F.when(F.trim("national_id") != "", F.col("national_id"))
                          .alias("national_id"))
    first = (known.where(F.col("national_id").isNotNull())
             .groupBy("national_id").agg(F.min("guest_id").alias("_first")))
    return known.join(first, "national_id", "left").select(
        "guest_id", F.coalesce("_first", "guest_id").alias("survivor_id"))


def merged_people(guests: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: name and national id of the surviving record, the first known
    phone and mail address by id, and how many records were merged."""
    def first_known(column: str):
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("guest_id"))).alias(column)

    return (guests.join(persons, "guest_id").groupBy("survivor_id")
            .agg(F.min_by("full_name", "guest_id").alias("full_name"), first_known("phone"),
                 first_known("email"), F.min_by("national_id", "guest_id").alias("national_id"),
                 F.count(F.lit(1)).alias("merged_records"))
            .withColumnRenamed("survivor_id", "guest_id"))


def repoint(rows: DataFrame, persons: DataFrame, column: str) -> DataFrame:
    """``rows`` with merged guest ids in ``column`` replaced by the surviving ones; other
    references stay. Only merged records take part in the join."""
    moved = persons.where(F.col("guest_id") != F.col("survivor_id")).select(
        F.col("guest_id").alias("_old"), F.col("survivor_id").alias("_new"))
    return (rows.join(moved, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("_new", column)).select(*rows.columns))


def references(rows: DataFrame, persons: DataFrame, column: str, out: str) -> DataFrame:
    """``(guest_id, out)``: distinct ``rows`` that refer to any record of a person, summed
    per record before they meet the persons."""
    per_record = (rows.distinct().groupBy(F.col(column).alias("guest_id"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_record.join(persons, "guest_id").groupBy(F.col("survivor_id").alias("guest_id"))
            .agg(F.sum("_n").alias(out)))
