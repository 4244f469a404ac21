"""Jobs over the service catalogue, its two fragments, its change log and purchases.

The catalogue is one table ``service`` whose ``fragment`` column says where a row
is stored: ``A`` (meant for odd ids) or ``B`` (even ids). Fragment A is the one the
change log, the price rule and the audit trail apply to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.functions.expr import mod_keep_sign
from tablerules.functions.rules import Check, NotAfter, NotNull, OneOf, Rule
from tablerules.operators import asof, audit, changes, fragments, limits, quality, reports
from tablerules.plans.common import AS_OF_TIME, PRICE_RULE, SERVICE_STATUSES, Outputs
from tablerules.sources import define_view, load
from tablerules.sources.schemas import CATALOGUE_COLUMNS, SPECS

ROW_BUDGET = 10
CHOSEN_SERVICES = [1, 3, 5]


def fragment(service: DataFrame, label: str) -> DataFrame:
    """One fragment's rows, in the catalogue's shape (no label)."""
    return service.where(F.col("fragment") == label).select(*CATALOGUE_COLUMNS)


def fragment_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fragments A and B of the stored catalogue."""
    service = load(spark, data_dir, "service")
    return fragment(service, "A"), fragment(service, "B")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "service_change")


def price_limits(spark: SparkSession) -> DataFrame:
    """The rules table holding the maximum-price rule."""
    return limits.limits_table(spark, [PRICE_RULE])


# --- fragments ------------------------------------------------------------------

def recombine_services(spark: SparkSession, data_dir: str, view: str = "service_all"
                       ) -> DataFrame:
    """The whole catalogue as the bag union of both fragments, published as ``view``."""
    a, b = fragment_parts(spark, data_dir)
    return define_view(fragments.recombine([a, b]), view)


def _reconcile_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    a, b = fragment_parts(spark, data_dir)
    return {"service_a": a, "service_b": b, "service_all": fragments.recombine([a, b])}


def reconcile_fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each fragment and of the recombined whole."""
    return fragments.reconcile_counts(_reconcile_inputs(spark, data_dir))


def reconcile_fragment_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ``service_id mod 97`` over each fragment and over the whole."""
    return fragments.reconcile_checksums(_reconcile_inputs(spark, data_dir), "service_id")


def reconciliation_line(parts: dict[str, DataFrame], key: str = "service_id") -> DataFrame:
    """One row comparing fragments A and B with the whole by count and key checksum."""
    def one(df: DataFrame, p: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(f"{p}_rows"),
                      F.sum(mod_keep_sign(F.col(key), 97)).cast("long").alias(f"{p}_checksum"))

    line = (one(parts["service_a"], "a").crossJoin(one(parts["service_b"], "b"))
            .crossJoin(one(parts["service_all"], "all")))
    zero = F.lit(0)
    balanced = ((F.col("a_rows") + F.col("b_rows") == F.col("all_rows"))
                & (F.coalesce("a_checksum", zero) + F.coalesce("b_checksum", zero)
                   == F.coalesce("all_checksum", zero)))
    return line.select("a_rows", "b_rows", "all_rows", "a_checksum", "b_checksum",
                       "all_checksum", balanced.alias("balanced"))


def fragment_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line reconciliation of both fragments against the recombined whole."""
    return reconciliation_line(_reconcile_inputs(spark, data_dir))


def locate_services_in_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each service touched by the change log is stored, by fragment."""
    touched = _changes(spark, data_dir).select("service_id").where(F.col("service_id").isNotNull())
    return (load(spark, data_dir, "service").join(touched, "service_id", "left_semi")
            .select("service_id", "fragment", "service_name"))


def misrouted_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows stored in the wrong fragment under odd-to-A, even-to-B routing."""
    return fragments.misrouted(load(spark, data_dir, "service"), "service_id")


def fragment_services(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Re-split the distinct recombined catalogue by id parity and store it
    partitioned by fragment."""
    a, b = fragment_parts(spark, data_dir)
    routed = fragments.route_by_parity(fragments.recombine([a, b]).distinct(), "service_id")
    return Outputs(spark, "fragment_services", out_dir).save(routed, "service", ["fragment"])


def global_service_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ids held by more than one row across fragments, and whether they differ."""
    return fragments.key_conflicts(load(spark, data_dir, "service"), "service_id",
                                   value_cols=CATALOGUE_COLUMNS[1:])


def service_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of services and total list price per service type, both fragments."""
    a, b = fragment_parts(spark, data_dir)
    return reports.totals_by_type(fragments.recombine([a, b]))


def service_price_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-catalogue row count, price total and highest price."""
    a, b = fragment_parts(spark, data_dir)
    return reports.global_stats(fragments.recombine([a, b]))


def row_budget(spark: SparkSession, data_dir: str, budget: int = ROW_BUDGET) -> DataFrame:
    """Rows of both fragments together against a fixed budget."""
    a, b = fragment_parts(spark, data_dir)
    return reports.row_budget([a, b], budget)


def raise_service_price(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        service_type: str = "Dining", amount: str = "2.00") -> DataFrame:
    """Raise the price of fragment-A services of one type in one set-wise update."""
    service = load(spark, data_dir, "service")
    where = (F.col("fragment") == "A") & (F.col("service_type") == service_type)
    raised = changes.update_where(
        service, where, {"price": (F.col("price") + F.lit(amount).cast("decimal(10,2)"))
                         .cast("decimal(10,2)")})
    return Outputs(spark, "raise_service_price", out_dir).save(raised, "service")


def delete_inactive_services(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """The catalogue without rows whose status is exactly 'Inactive'."""
    kept = changes.delete_where(load(spark, data_dir, "service"), F.col("status") == "Inactive")
    return Outputs(spark, "delete_inactive_services", out_dir).save(kept, "service")


def catalogue_rules() -> list[Rule]:
    """Rules added to fragment A of the catalogue."""
    return [
        Check("price_non_negative", F.col("price") >= 0),
        OneOf("status_domain", "status", SERVICE_STATUSES),
        NotNull("name_required", "service_name"),
    ]


def service_catalog_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragment-A rows breaking each newly added rule, zero counts included."""
    a, _ = fragment_parts(spark, data_dir)
    return (quality.violation_summary(a, catalogue_rules())
            .select("rule", F.col("violations").cast("long").alias("violations")))


def insert_services(spark: SparkSession, data_dir: str, inserts: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Insert new services into fragment A under its key and all its rules, in ``seq`` order.

    ``inserts`` holds ``seq`` and the catalogue columns. Writes the fragment with the accepted
    rows added and a quarantine table; stored rows never change.
    """
    out = Outputs(spark, "insert_services", out_dir)
    stored, _ = fragment_parts(spark, data_dir)
    rules = [NotNull("key_required", "service_id"), NotNull("name_required", "service_name"),
             Check("price_non_negative", F.col("price") >= 0),
             Check("price_limit", F.col("price") <= PRICE_RULE[1]),
             OneOf("status_domain", "status", SERVICE_STATUSES)]
    judged = out.save(changes.judge_inserts(stored, inserts, rules, "service_id", "seq"), "judged")
    accepted = F.size("failed_rules") == 0
    out.save(changes.append_rows(stored, judged.where(accepted)), "service_a")
    out.save(judged.where(~accepted), "quarantine")
    return judged.select("seq", "service_id", accepted.alias("accepted"), "failed_rules")


def validate_service_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Quarantine fragment-A rows that break its rules, with every broken rule."""
    a, _ = fragment_parts(spark, data_dir)
    accepted, rejected = quality.validate(a, catalogue_rules())
    out = Outputs(spark, "validate_service_catalog", out_dir)
    out.save(accepted, "accepted")
    return out.save(rejected.select("service_id", "violations"), "quarantine")


# --- change log ------------------------------------------------------------------

def apply_service_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Merge the change log into fragment A; write the new snapshot."""
    a, _ = fragment_parts(spark, data_dir)
    merged = changes.apply_changes(a, _changes(spark, data_dir))
    return Outputs(spark, "apply_service_changes", out_dir).save(merged, "service_a")


def change_rules() -> list[Rule]:
    """Rules a change row must meet for its transaction to be admitted."""
    op, sid = F.col("op"), F.col("service_id")
    upsert = op == "upsert"
    return [
        Check("key_required", ~(op.isin("upsert", "delete") & sid.isNull())),
        Check("price_non_negative", F.when(upsert, F.col("price") >= 0)),
        Check("status_domain", F.when(upsert, F.col("status").isin(*SERVICE_STATUSES))),
        Check("name_required", ~(upsert & F.col("service_name").isNull())),
    ]


def admit_transactions(change_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing admission of change transactions: ``(admitted_rows, verdicts)``."""
    return changes.admit_batches(change_log, change_rules(), "txn_id",
                                 SPECS["service_change"].columns)


def admit_change_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Admit change transactions all or nothing; quarantine rejected ones."""
    admitted, verdicts = admit_transactions(_changes(spark, data_dir))
    out = Outputs(spark, "admit_change_transactions", out_dir)
    decided = out.save(verdicts, "verdicts")
    out.save(admitted, "admitted_changes")
    out.save(decided.where(~F.col("accepted")), "quarantine")
    return decided


def audit_trail(spark: SparkSession, data_dir: str, before: str, out_dir: str | None,
                job: str) -> DataFrame:
    a, _ = fragment_parts(spark, data_dir)
    trail = audit.audit_totals(a, _changes(spark, data_dir), before=before)
    out = Outputs(spark, job, out_dir)
    return out.save(trail, "audit")


def audit_service_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Fragment A's price total before and after each change statement, appended to
    an audit table."""
    return audit_trail(spark, data_dir, "previous", out_dir, "audit_service_totals")


def audit_service_totals_high_water(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """The audit trail where each before-total is the highest earlier after-total."""
    return audit_trail(spark, data_dir, "high_water", out_dir,
                       "audit_service_totals_high_water")


def audit_trail_by_transaction(spark: SparkSession, data_dir: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Fragment A's price total before and after each admitted change transaction.

    Transactions are admitted all or nothing, statements over the price rule are
    rejected, and the applied statements are audited one by one (previous-total
    form); the statement trail is then rolled up per transaction, by first seq.
    """
    a, _ = fragment_parts(spark, data_dir)
    out = Outputs(spark, "audit_trail_by_transaction", out_dir)
    admitted, _ = admit_transactions(_changes(spark, data_dir))
    applied, _ = limits.split_by_limit(admitted, price_limits(spark), PRICE_RULE[0])
    applied = out.save(applied, "applied_changes")
    trail = out.save(audit.audit_totals(a, applied), "audit")
    per_txn = audit.totals_per_batch(trail, applied)
    return out.save(per_txn, "audit_by_transaction").orderBy("first_seq", "txn_id")


def service_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of the log to a fragment-A service with the price before and after
    it, by seq and service."""
    a, _ = fragment_parts(spark, data_dir)
    return (changes.value_changes(a, _changes(spark, data_dir))
            .orderBy("seq", "service_id"))


def continue_audit(spark: SparkSession, trail_dir: str, run: int, delivered: DataFrame,
                   opening: DataFrame | None = None) -> DataFrame:
    """Run ``run`` (1, 2, ...) of one lasting audit trail of fragment A's price total.

    Statements already in the trail are skipped. New ones are merged into fragment A as the
    earlier runs left it (``opening`` before the first) and logged. Each run writes its own
    part of the tables ``audit`` and ``service_a`` and reads only those of earlier runs, so
    repeating a run, finished or broken off, leaves the same tables. Returns one row:
    ``(run, delivered, added, bef_total, aft_total)``.
    """
    out = Outputs(spark, "continue_audit", trail_dir)
    if run == 1:
        before, fresh = opening.select(*CATALOGUE_COLUMNS), delivered
        newest = F.lit(0).cast(audit.TOTAL)
    else:
        before = spark.read.parquet(out.path(f"service_a/run={run - 1}"))
        earlier = spark.read.parquet(out.path("audit")).where(F.col("run") < run)
        fresh = delivered.join(earlier.select("seq"), "seq", "left_anti").select(*delivered.columns)
        last = earlier.agg(F.count(F.lit(1)), F.max_by("aft_total", F.struct("run", "seq"))).first()
        newest = F.lit(last[1] if last[0] else 0).cast(audit.TOTAL)
    first = run == 1 or not last[0]
    trail = out.save(audit.audit_totals(before, fresh, before="previous" if first else "stored"),
                     f"audit/run={run}")
    out.save(changes.apply_changes(before, fresh), f"service_a/run={run}")
    seen = delivered.agg(F.countDistinct("seq").alias("delivered"))
    logged = trail.agg(F.count(F.lit(1)).alias("added"), F.max_by("aft_total", "seq").alias("_aft"))
    return seen.crossJoin(logged).select(
        F.lit(run).alias("run"), "delivered", "added", newest.alias("bef_total"),
        F.when(F.col("added") > 0, F.col("_aft")).otherwise(newest).alias("aft_total"))


def latest_audit_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of the price-total audit trail (latest time, then largest seq)."""
    a, _ = fragment_parts(spark, data_dir)
    trail = audit.audit_totals(a, _changes(spark, data_dir))
    return audit.latest_row(trail, ["changed_at", "seq"])


def flag_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each proposed price above the active maximum-price rule."""
    upserts = (_changes(spark, data_dir).where(F.col("op") == "upsert")
               .select("seq", "service_id", "price").distinct())
    return (limits.flag_over_limit(upserts, price_limits(spark), PRICE_RULE[0], "price")
            .select("seq", "service_id", "price", "alert"))


def limit_function_in_sql(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The whole catalogue checked by a SQL statement that calls ``should_alert``, the
    maximum-price rule as a function, which stays available to the session. The rule is read
    from the stored table ``business_limits``."""
    rules = Outputs(spark, "limit_function_in_sql", out_dir).save(price_limits(spark), "business_limits")
    limits.create_limit_function(spark, rules, PRICE_RULE[0])
    return spark.sql("SELECT service_id, fragment, price, should_alert(service_id, price) AS alert "
                     "FROM {service}", service=load(spark, data_dir, "service"))


def enforce_price_limit(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Merge the change log into fragment A, rejecting statements over the price rule."""
    a, _ = fragment_parts(spark, data_dir)
    after, rejected = limits.enforce_limit(a, _changes(spark, data_dir), price_limits(spark),
                                           PRICE_RULE[0])
    out = Outputs(spark, "enforce_price_limit", out_dir)
    out.save(after, "service_a")
    return out.save(rejected, "rejected")


def service_totals_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total price per type after the change log is merged into fragment A."""
    a, b = fragment_parts(spark, data_dir)
    merged = changes.apply_changes(a, _changes(spark, data_dir))
    return reports.totals_by_type(fragments.recombine([merged, b]), sort=False)


def catalogue_change_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """End-to-end catalogue run: admit transactions, guard prices, merge into
    fragment A, audit totals, reconcile fragments. Returns the new fragment A."""
    out = Outputs(spark, "catalogue_change_cycle", out_dir)
    a, b = fragment_parts(spark, data_dir)
    admitted, verdicts = admit_transactions(_changes(spark, data_dir))
    out.save(verdicts.where(~F.col("accepted")), "rejected_transactions")
    admitted = out.save(admitted, "admitted_changes")
    applied, over = limits.split_by_limit(admitted, price_limits(spark), PRICE_RULE[0])
    out.save(over, "rejected_statements")
    applied = out.save(applied, "applied_changes")
    out.save(audit.audit_totals(a, applied), "audit")
    new_a = out.save(changes.apply_changes(a, applied), "service_a")
    parts = {"service_a": new_a, "service_b": b,
             "service_all": fragments.recombine([new_a, b])}
    out.save(reconciliation_line(parts), "reconciliation")
    return new_a


# --- purchases -------------------------------------------------------------------

def service_bookings_for_services(spark: SparkSession, data_dir: str,
                                  ids: list[int] | None = None) -> DataFrame:
    """Purchases of chosen fragment-A services with the buyer's name, by date."""
    a, _ = fragment_parts(spark, data_dir)
    return reports.purchases_of(a, load(spark, data_dir, "service_booking"),
                                load(spark, data_dir, "guest"), ids or CHOSEN_SERVICES)


def service_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and purchase amount per service and month, by service and month."""
    return (reports.purchases_by_month(load(spark, data_dir, "service_booking"))
            .orderBy(F.col("service_id").asc_nulls_last(), F.col("month").asc_nulls_last()))


def recent_guest_spend(spark: SparkSession, data_dir: str, as_of=AS_OF_TIME) -> DataFrame:
    """What each purchase's guest spent in the ten days up to it, to notice unusual spending."""
    return reports.recent_spend(load(spark, data_dir, "service_booking"), as_of=as_of)


def any_service_bookings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` purchase rows, in no particular order: a quick look at the table."""
    return load(spark, data_dir, "service_booking").limit(n)


def purchase_rules(as_of=AS_OF_TIME) -> list[Rule]:
    """Declared rules of a purchase."""
    return [
        Check("amount_positive", F.col("amount") > 0),
        NotAfter("date_not_future", "booking_date", as_of),
        NotNull("guest_required", "guest_id"),
        NotNull("service_required", "service_id"),
    ]


def validate_service_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Keep valid purchases once each and quarantine invalid ones with their reasons."""
    rows = load(spark, data_dir, "service_booking").distinct()
    accepted, rejected = quality.validate(rows, purchase_rules())
    out = Outputs(spark, "validate_service_bookings", out_dir)
    out.save(accepted, "accepted")
    return out.save(rejected.select("service_booking_id", "violations"), "quarantine")


def purchase_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each purchase charged against the list price its service had at that moment.

    The newest change up to the purchase decides; without one, the stored row of fragment A.
    Where fragment A has no row then, fragment B's stored price stands.
    """
    purchases = load(spark, data_dir, "service_booking").distinct()
    log = _changes(spark, data_dir).where(F.col("op").isin("upsert", "delete"))
    dated = asof.latest_change_at(purchases, log, "service_id", "booking_date", "changed_at",
                                  "seq", ["op", "price"])
    stored = (load(spark, data_dir, "service").groupBy("service_id")
              .agg(*[F.max(F.when(F.col("fragment") == f, F.struct("price"))).alias(f)
                     for f in ("A", "B")]))
    price = (F.when(F.col("booking_date").isNull(), None)
             .when(F.col("change.op") == "upsert", F.col("change.price"))
             .when(F.col("change").isNull() & F.col("A").isNotNull(), F.col("A.price"))
             .otherwise(F.col("B.price")))
    return (dated.join(stored, "service_id", "left")
            .select("service_booking_id", "service_id", "amount", price.alias("list_price"))
            .withColumn("difference", (F.col("amount") - F.col("list_price")).cast("decimal(11,2)")))


def duplicate_service_booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids stored more than once, and whether all copies are identical."""
    sb = load(spark, data_dir, "service_booking")
    image = F.struct(*sb.columns)
    return (sb.groupBy("service_booking_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(image).alias("_low"),
                 F.max(image).alias("_high"))
            .where(F.col("copies") > 1)
            .select("service_booking_id", "copies", F.col("_low").eqNullSafe(F.col("_high")).alias("identical")))


# --- census ------------------------------------------------------------------------

CENSUS_TABLES = ["room_type", "room", "guest", "booking", "charge", "payment", "service",
                 "service_booking", "service_change", "hier", "triple", "patient_med"]


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table, each read under its declared types (a mismatch
    fails the job), ordered by name."""
    return reports.census({n: load(spark, data_dir, n, strict=True) for n in CENSUS_TABLES})
