"""The per-transaction audit trail against a plain replay: the applied statements are
run one at a time over fragment A in seq order, the total is re-summed after each,
and the statements are then grouped by transaction."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_bag, sf_dir
from tablerules.plans.catalogue import audit_trail_by_transaction


def replay_by_transaction(folder: str, applied_dir: str) -> list[tuple]:
    service = pq.read_table(f"{folder}/service.parquet").to_pylist()
    state = {r["service_id"]: r["price"] for r in service if r["fragment"] == "A"}
    rows = {(r["seq"], r["txn_id"], r["op"], r["changed_at"], r["service_id"], r["price"])
            for r in pq.read_table(applied_dir).to_pylist()}
    by_seq = collections.defaultdict(list)
    for r in rows:
        by_seq[r[0]].append(r)
    before, trail = 0, {}
    for seq in sorted(by_seq):
        for _, _, op, _, key, price in by_seq[seq]:
            if key is None:
                continue
            if op == "upsert":
                state[key] = price
            elif op == "delete":
                state.pop(key, None)
        prices = [p for p in state.values() if p is not None]
        after = sum(prices) if prices else None
        trail[seq] = (before, after, min(r[3] for r in by_seq[seq]))
        before = after
    txns = collections.defaultdict(set)
    for r in rows:
        txns[r[1]].add(r[0])
    out = []
    for txn, seqs in txns.items():
        first, last = min(seqs), max(seqs)
        out.append((txn, first, last, len(seqs), trail[first][0], trail[last][1],
                    trail[last][2]))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_transaction_trail_equals_replay(spark, folder, out_dir):
    d = sf_dir(folder)
    got = audit_trail_by_transaction(spark, d, out_dir)
    assert got.columns == ["txn_id", "first_seq", "last_seq", "statements", "bef_total",
                           "aft_total", "changed_at"]
    want = replay_by_transaction(d, f"{out_dir}/applied_changes")
    assert_same_bag(got.collect(), want, f"transaction trail@{folder}")
