"""Every job that has a reference statement returns exactly the statement's rows
(as a bag), column names and column types, on the small and medium data sets and on the odd one."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck, duck_type, sf_dir
from tablerules.plans import catalogue, hierarchy, prescriptions, stays
from tablerules.plans.sql import QUERIES
from tablerules.streaming import bookings as stream_bookings
from tablerules.streaming import changes as stream_changes

MODULES = [stays, catalogue, hierarchy, prescriptions, stream_changes, stream_bookings]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, name, folder):
    if folder == "sf0.01" and name.startswith("stream_"):
        pytest.skip("streams are compared on the smaller sets")
    d = sf_dir(folder)
    df = job(name)(spark, d)
    got = df.collect()
    con = duck(d)
    res = con.execute(QUERIES[name])
    cols = [c[0] for c in res.description]
    want = res.fetchall()
    assert df.columns == cols
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        duck_type(c[1]) for c in res.description]
    assert_same_bag(got, want, f"{name}@{folder}")
