"""Subtree totals of the category hierarchy on a small hand-built graph: a diamond
counts its shared node once per ancestor, an unreachable loop is ignored, and a loop
a root reaches raises."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tablerules.operators.graph import CycleError, descendant_pairs
from tablerules.plans.hierarchy import subtree_totals

EDGE_SCHEMA = "parent_id long, child_id long, relation_type string"
EDGES = [(None, 1, "root"), (1, 2, "cat"), (1, 3, "cat"), (2, 4, "svc"), (3, 4, "svc"),
         (4, 5, "svc"), (1, 2, "cat"), (2, None, "svc"),
         (9, 10, "svc"), (10, 9, "svc")]


def test_subtree_totals_on_a_diamond(spark):
    catalogue = spark.createDataFrame(
        [(2, None), (3, Decimal("1.00")), (4, Decimal("10.00")), (5, Decimal("5.00")),
         (5, Decimal("7.00")), (77, Decimal("3.00"))],
        "service_id long, price decimal(10,2)")
    pairs = descendant_pairs(spark.createDataFrame(EDGES, EDGE_SCHEMA))
    got = {r.node_id: (r.descendants, r.catalogue_rows, r.total_price)
           for r in subtree_totals(pairs, catalogue).collect()}
    assert got == {
        1: (4, 5, Decimal("23.00")),
        2: (2, 4, Decimal("22.00")),
        3: (2, 4, Decimal("23.00")),
        4: (1, 3, Decimal("22.00")),
        5: (0, 2, Decimal("12.00")),
    }


def test_reachable_cycle_raises(spark):
    edges = spark.createDataFrame(EDGES + [(5, 2, "svc")], EDGE_SCHEMA)
    with pytest.raises(CycleError):
        descendant_pairs(edges).collect()
