"""Jobs over prescriptions (``patient_med``); a prescription's patient is a guest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.functions.rules import Check, ForeignKey, MaxLength, NotNull, Rule, UniqueKey
from tablerules.operators import changes, coverage, quality
from tablerules.plans.common import AS_OF_DATE, Outputs
from tablerules.sources import load


def prescription_rules(guests: DataFrame, unique_key: bool = True) -> list[Rule]:
    """Declared rules of a prescription."""
    rules = [
        ForeignKey("patient_fk", ("patient_id",), guests, ("guest_id",), null_fails=True),
        NotNull("name_required", "med_name"),
        MaxLength("name_length", "med_name", 80),
        Check("dose_non_negative", F.col("dose_mg") >= 0),
        Check("date_order", F.col("end_dt").isNull() | (F.col("end_dt") >= F.col("start_dt"))),
    ]
    if unique_key:
        rules.append(UniqueKey("key_unique", ("patient_med_id",)))
    return rules


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    meds = load(spark, data_dir, "patient_med").distinct()
    return quality.with_violations(meds, prescription_rules(load(spark, data_dir, "guest")))


def validate_prescriptions(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Keep valid prescriptions and quarantine each invalid one with all its reasons."""
    checked = _checked(spark, data_dir)
    out = Outputs(spark, "validate_prescriptions", out_dir)
    out.save(checked.where(F.size("violations") == 0).drop("violations"), "accepted")
    return out.save(checked.where(F.size("violations") > 0)
                    .select("patient_med_id", "violations"), "quarantine")


def prescription_report(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Accepted prescriptions with the patient's name, by prescription id."""
    checked = _checked(spark, data_dir)
    out = Outputs(spark, "prescription_report", out_dir)
    out.save(checked.where(F.size("violations") > 0)
             .select("patient_med_id", "violations"), "quarantine")
    accepted = out.save(checked.where(F.size("violations") == 0).drop("violations"), "accepted")
    names = load(spark, data_dir, "guest").select(F.col("guest_id").alias("patient_id"),
                                                 F.col("full_name").alias("patient_name"))
    report = (accepted.join(names, "patient_id")
              .select("patient_med_id", "patient_name", "med_name", "dose_mg", "start_dt",
                      "end_dt"))
    return out.save(report, "report").orderBy("patient_med_id")


def active_prescriptions(spark: SparkSession, data_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    """Per patient, the accepted prescriptions running on ``as_of`` (started on or
    before it, open-ended or ending on or after it): how many, how many distinct
    medicines, and their total dose, by patient id.

    Medicines are counted, never listed, so a patient with a large share of all
    prescriptions stays a partial aggregate rather than one collected group.
    """
    day = F.lit(as_of)
    running = (_checked(spark, data_dir)
               .where((F.size("violations") == 0) & (F.col("start_dt") <= day)
                      & (F.col("end_dt").isNull() | (F.col("end_dt") >= day))))
    per_patient = (running.groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("active_prescriptions"),
                        F.countDistinct("med_name").alias("medicines"),
                        F.sum("dose_mg").cast("decimal(16,2)").alias("total_dose_mg")))
    names = load(spark, data_dir, "guest").select(F.col("guest_id").alias("patient_id"),
                                                 F.col("full_name").alias("patient_name"))
    return (per_patient.join(names, "patient_id")
            .select("patient_id", "patient_name", "active_prescriptions", "medicines",
                    "total_dose_mg")
            .orderBy("patient_id"))


def prescription_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prescriptions breaking each declared rule, zero counts included."""
    meds = load(spark, data_dir, "patient_med").distinct()
    rules = prescription_rules(load(spark, data_dir, "guest"), unique_key=False)
    rules[0] = ForeignKey("patient_fk", ("patient_id",), load(spark, data_dir, "guest"),
                          ("guest_id",))
    return (quality.violation_summary(meds, rules)
            .select("rule", F.col("violations").cast("long").alias("violations")))


def register_placeholders(spark: SparkSession, guests: DataFrame, registrations: DataFrame,
                          out_dir: str | None = None) -> DataFrame:
    """Insert registrations whose guest id is not taken; stored guests never change.
    Writes and returns the new guest table."""
    merged = changes.insert_ignore(guests, registrations.select(*guests.columns), ["guest_id"],
                                   ["guest_id"])
    return Outputs(spark, "register_placeholders", out_dir).save(merged, "guest")


def medication_courses(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Continuous courses of one medicine per patient, with the highest dose prescribed for
    one day, which reveals double prescribing. Faulty prescriptions are quarantined."""
    out = Outputs(spark, "medication_courses", out_dir)
    meds = load(spark, data_dir, "patient_med").distinct()
    rules = prescription_rules(load(spark, data_dir, "guest"), unique_key=False)
    checked = out.save(quality.with_violations(meds, rules), "checked")
    out.save(checked.where(F.size("violations") > 0), "quarantine")
    sound = checked.where(F.size("violations") == 0).withColumn(
        "medicine", F.lower(F.trim("med_name")))
    return (coverage.courses(sound, ["patient_id", "medicine"], "start_dt", "end_dt", "dose_mg")
            .select("patient_id", "medicine", "start_dt", "end_dt",
                    F.col("spans").alias("prescriptions"),
                    F.col("peak").cast("decimal(16,2)").alias("peak_dose_mg")))
