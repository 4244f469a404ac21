"""Occupancy per room type and month: the operator against its reference statement,
the job against the statement over the stays it admitted, and a worked example."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from conftest import assert_same_bag, duck, sf_dir
from tablerules.operators.reports import occupancy_by_month
from tablerules.plans.sql import OCCUPANCY_OF_STAYS_BY_MONTH
from tablerules.plans.stays import stays_occupancy_by_month
from tablerules.sources import load


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_operator_matches_statement(spark, folder):
    d = sf_dir(folder)
    df = occupancy_by_month(load(spark, d, "booking"), load(spark, d, "room"),
                            load(spark, d, "room_type"))
    res = duck(d).execute(OCCUPANCY_OF_STAYS_BY_MONTH)
    assert df.columns == [c[0] for c in res.description]
    assert_same_bag(df.collect(), res.fetchall(), f"occupancy@{folder}")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_counts_admitted_stays_only(spark, folder, out_dir):
    d = sf_dir(folder)
    got = stays_occupancy_by_month(spark, d, out_dir)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW booking AS SELECT * FROM read_parquet('{out_dir}/accepted/*.parquet')")
    for t in ("room", "room_type"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    want = con.execute(OCCUPANCY_OF_STAYS_BY_MONTH).fetchall()
    rows = got.collect()
    assert_same_bag(rows, want, f"occupancy job@{folder}")
    # Admitted stays never overlap in a room, so no type is over-full.
    assert all(r["occupancy_pct"] <= Decimal("100.00") for r in rows)


def test_worked_example(spark):
    d = dt.date
    rooms = spark.createDataFrame(
        [(1, 10), (2, 10), (3, 20)], "room_id long, room_type_id long")
    types = spark.createDataFrame(
        [(10, "Double", Decimal("80.00")), (20, "Suite", Decimal("200.00"))],
        "room_type_id long, type_name string, price_per_night decimal(10,2)")
    stays = spark.createDataFrame([
        (1, 1, d(2024, 1, 30), d(2024, 2, 2)),    # 2 nights in January, 1 in February
        (2, 2, d(2024, 2, 28), d(2024, 3, 1)),    # leap day: 2 nights in February
        (3, 3, d(2024, 1, 15), d(2024, 4, 5)),    # 17 + 29 + 31 + 4 nights
        (4, 1, d(2024, 1, 10), d(2024, 1, 10)),   # no night
        (5, 2, d(2024, 1, 20), d(2024, 1, 12)),   # ends before it starts: no night
        (6, 9, d(2024, 1, 1), d(2024, 1, 5)),     # unknown room
        (7, 1, None, d(2024, 1, 5)),              # no start
        (8, 3, d(2024, 4, 30), d(2024, 5, 1)),    # last night of April
    ], "booking_id long, room_id long, check_in date, check_out date")
    got = {(r.room_type_id, r.month): (r.stays, r.occupied_nights, r.room_nights,
                                       r.occupancy_pct)
           for r in occupancy_by_month(stays, rooms, types).collect()}
    assert got == {
        (10, d(2024, 1, 1)): (1, 2, 62, Decimal("3.23")),
        (10, d(2024, 2, 1)): (2, 3, 58, Decimal("5.17")),
        (20, d(2024, 1, 1)): (1, 17, 31, Decimal("54.84")),
        (20, d(2024, 2, 1)): (1, 29, 29, Decimal("100.00")),
        (20, d(2024, 3, 1)): (1, 31, 31, Decimal("100.00")),
        (20, d(2024, 4, 1)): (2, 5, 30, Decimal("16.67")),
    }
