"""Physical plans of the core operators: no cartesian product or row-at-a-time Python
UDF, scans read only the columns a job uses, and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tablerules.operators import audit, changes, intervals, prefix, reports
from tablerules.plans.catalogue import fragment_parts
from tablerules.sources import load


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str) -> dict[str, list[tuple[str, str]]]:
    """``{table: [(pushed_filters, read_schema), ...]}`` of every Parquet scan."""
    out: dict[str, list[tuple[str, str]]] = {}
    for block in text.split("\n\n"):
        if "Scan parquet" not in block:
            continue
        table = re.search(r"/(\w+)\.parquet", block)
        pushed = re.search(r"PushedFilters: (.*)", block)
        schema = re.search(r"ReadSchema: (.*)", block)
        if table and schema:
            out.setdefault(table.group(1), []).append(
                (pushed.group(1) if pushed else "", schema.group(1)))
    return out


def columns(schema: str) -> set[str]:
    return set(re.findall(r"(\w+):", schema))


@pytest.fixture(scope="module")
def tables(spark):
    d = sf_dir("sf0.001")
    names = ["booking", "guest", "room", "room_type", "charge", "payment", "service",
             "service_booking", "service_change"]
    return {n: load(spark, d, n) for n in names}


def built(t, name):
    a, _ = fragment_parts(t["service"].sparkSession, sf_dir("sf0.001"))
    return {
        "bill": lambda: reports.booking_totals(t["booking"], t["guest"], t["room"],
                                               t["room_type"], t["charge"]),
        "high_charges": lambda: reports.high_charges(t["charge"], t["booking"], t["guest"]),
        "purchases": lambda: reports.purchases_of(a, t["service_booking"], t["guest"], [5, 7]),
        "overlap_pairs": lambda: intervals.overlap_pairs(t["booking"]),
        "occupancy": lambda: reports.occupancy_by_month(t["booking"], t["room"], t["room_type"]),
        "admission": lambda: intervals.admit_intervals(t["booking"]),
        "change_merge": lambda: changes.apply_changes(a.drop("fragment"), t["service_change"]),
        "audit": lambda: audit.audit_totals(a, t["service_change"]),
        "guest_summary": lambda: reports.guest_summary(t["booking"], t["guest"], t["room"],
                                                       t["room_type"], t["charge"],
                                                       t["payment"]),
        "purchase_revenue": lambda: reports.purchases_by_month(t["service_booking"]),
    }[name]()


@pytest.mark.parametrize("name", ["bill", "high_charges", "purchases", "overlap_pairs",
                                  "occupancy", "admission", "change_merge", "audit",
                                  "guest_summary", "purchase_revenue"])
def test_no_cartesian_product_or_row_udf(tables, name):
    text = plan_text(built(tables, name))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_bill_reads_only_the_columns_it_uses(tables):
    s = scans(plan_text(built(tables, "bill")))
    assert columns(s["booking"][0][1]) == {"booking_id", "guest_id", "room_id"}
    assert columns(s["charge"][0][1]) == {"booking_id", "cost"}
    assert columns(s["guest"][0][1]) == {"guest_id", "full_name"}


def test_occupancy_reads_stay_dates_only(tables):
    s = scans(plan_text(built(tables, "occupancy")))
    assert columns(s["booking"][0][1]) == {"room_id", "check_in", "check_out"}


def test_filters_reach_the_scan(tables):
    s = scans(plan_text(built(tables, "high_charges")))
    assert any("GreaterThan(cost" in pushed for pushed, _ in s["charge"])
    s = scans(plan_text(built(tables, "purchases")))
    assert any("In(service_id" in pushed for pushed, _ in s["service_booking"])
    s = scans(plan_text(tables["service"].where(F.col("fragment") == "A").select("service_id")))
    assert any("EqualTo(fragment,A)" in pushed for pushed, _ in s["service"])


def test_purchase_revenue_leaves_the_buyer_unread(tables):
    s = scans(plan_text(built(tables, "purchase_revenue")))
    assert columns(s["service_booking"][0][1]) == {"service_booking_id", "service_id",
                                                   "booking_date", "amount"}


def test_guest_summary_joins_guests_once(tables):
    s = scans(plan_text(built(tables, "guest_summary")))
    assert len(s["guest"]) == 1 and len(s["booking"]) == 1


def test_audit_shuffles_each_change_once_before_the_totals(tables):
    """By service, by statement and into the order of the log; repeats need no shuffle."""
    assert len(re.findall(r"^\(\d+\) Exchange$", plan_text(built(tables, "audit")), re.M)) == 3


def test_audit_in_ranges_works_out_the_statements_once(tables, monkeypatch):
    monkeypatch.setattr(prefix, "MAX_TASK_ROWS", 1)
    a, _ = fragment_parts(tables["service"].sparkSession, sf_dir("sf0.001"))
    trail = audit.audit_totals(a, tables["service_change"], before="high_water")
    assert "service_change" not in plan_text(trail)


def test_recent_spend_shuffles_and_sorts_purchases_once(tables):
    text = plan_text(reports.recent_spend(tables["service_booking"]))
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Sort$", text, re.M)) == 1
