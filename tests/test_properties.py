"""Properties over random small inputs: splitting and recombining fragments restores
the table, validation loses and invents no row, and admission, change merges, audit
totals, transitive closure, month occupancy and hierarchy descendants equal plain
sequential models whatever the input partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_intervals import replay_admission
from tablerules.functions.rules import Check, NotNull
from tablerules.operators import audit, changes, fragments, graph, intervals, quality
from tablerules.operators.reports import occupancy_by_month

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow,
                                           HealthCheck.function_scoped_fixture])

CAT = "service_id long, service_name string, service_type string, price decimal(10,2), status string"
CHG = ("seq long, txn_id long, op string, changed_at timestamp_ntz, service_id long, "
       "service_name string, service_type string, price decimal(10,2), status string")

prices = st.one_of(st.none(), st.integers(-500, 20_000).map(lambda c: Decimal(c) / 100))
keys = st.integers(1, 6)


@st.composite
def catalogues(draw):
    ids = draw(st.lists(keys, unique=True, max_size=6))
    return [(i, f"s{i}", draw(st.sampled_from(["Food", "Spa", None])), draw(prices), "Active")
            for i in ids]


@st.composite
def change_logs(draw):
    """Statements 1..n of one to three rows with distinct keys, some redelivered."""
    rows = []
    for seq in range(1, draw(st.integers(1, 8)) + 1):
        when = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=draw(st.integers(0, 50)))
        if draw(st.booleans()) and seq % 3 == 0:
            rows.append((seq, seq, "noop", when, None, None, None, None, None))
            continue
        for k in draw(st.lists(keys, unique=True, min_size=1, max_size=3)):
            if draw(st.integers(0, 3)) == 0:
                rows.append((seq, seq, "delete", when, k, None, None, None, None))
            else:
                rows.append((seq, seq, "upsert", when, k, f"n{seq}", "Food", draw(prices),
                             "Active"))
    repeats = draw(st.lists(st.sampled_from(rows), max_size=3)) if rows else []
    return rows + repeats


def replay_log(base, log):
    """Apply statements in seq order; return the final table and (seq, bef, aft) rows."""
    state = {r[0]: r for r in base}
    by_seq = {}
    for r in set(log):
        by_seq.setdefault(r[0], []).append(r)
    before, trail = Decimal(0), []
    for seq in sorted(by_seq):
        for _, _, op, _, k, name, typ, price, status in by_seq[seq]:
            if op == "upsert":
                state[k] = (k, name, typ, price, status)
            elif op == "delete":
                state.pop(k, None)
        values = [r[3] for r in state.values() if r[3] is not None]
        after = sum(values) if values else None
        trail.append((seq, before, after))
        before = after
    return set(state.values()), trail


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 30), st.sampled_from(["A", "B"]), prices),
                     max_size=20))
def test_split_then_recombine_restores_the_table(spark, rows):
    df = spark.createDataFrame(rows, "service_id long, fragment string, price decimal(10,2)")
    parts = fragments.split_fragments(df, {"a": "A", "b": "B"})
    back = fragments.recombine([parts["a"], parts["b"]]).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((i, p) for i, _, p in rows), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.none() | st.integers(-5, 5), prices), max_size=25))
def test_validation_keeps_every_row_once(spark, rows):
    data = [(i, a, p) for i, (a, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, amount long, price decimal(10,2)")
    rules = [NotNull("amount_required", "amount"), Check("amount_positive", df["amount"] > 0),
             Check("price_not_negative", df["price"] >= 0)]
    accepted, rejected = quality.validate(df, rules)
    ok = {r.id for r in accepted.collect()}
    bad = {r.id: r.violations for r in rejected.collect()}
    assert not ok & set(bad) and ok | set(bad) == {r[0] for r in data}
    for i, a, p in data:
        want = sorted(n for n, broken in [("amount_required", a is None),
                                          ("amount_positive", a is not None and a <= 0),
                                          ("price_not_negative", p is not None and p < 0)]
                      if broken)
        assert bad.get(i, []) == want


@SETTINGS
@given(stays=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(-3, 12)),
                      max_size=25),
       parts=st.integers(1, 7))
def test_admission_equals_sequential_model(spark, stays, parts):
    day = dt.date(2025, 3, 1)
    rows = [(i + 1, room, day + dt.timedelta(days=s), day + dt.timedelta(days=s + n))
            for i, (room, s, n) in enumerate(stays)]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    want = replay_admission(rows)
    for frame in (df, df.repartition(parts)):
        got = {r.booking_id: (r.room_id, r.accepted, r.conflict_booking_id)
               for r in intervals.admit_intervals(frame).collect()}
        assert got == want


@SETTINGS
@given(base=catalogues(), log=change_logs(), parts=st.integers(1, 5))
def test_change_merge_and_audit_equal_replay(spark, base, log, parts):
    base_df = spark.createDataFrame(base, CAT)
    log_df = spark.createDataFrame(log, CHG).repartition(parts)
    final, trail = replay_log(base, log)
    merged = {tuple(r) for r in changes.apply_changes(base_df, log_df).collect()}
    assert merged == final
    got = [(r.seq, r.bef_total, r.aft_total)
           for r in audit.audit_totals(base_df, log_df).orderBy("seq").collect()]
    assert got == trail


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 7), st.integers(1, 4)), max_size=14),
       noise=st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["isa", "hasPart"]),
                                st.none() | st.integers(0, 7)), max_size=4))
def test_transitive_closure_equals_model(spark, edges, noise):
    # Edges go from a lower to a higher class number, so the facts never loop.
    facts = {(f"c{a}", f"c{a + d}") for a, d in edges}
    triples = [(s, "isA", o) for s, o in facts]
    triples += [(f"c{a}", p, None if b is None else f"c{b}") for a, p, b in noise]
    triples += triples[:2]
    df = spark.createDataFrame(triples, "s string, p string, o string")
    level, want, depth = set(facts), set(), 1
    while level:
        want |= {(s, o, depth) for s, o in level}
        level = {(s, o2) for s, o in level for s2, o2 in facts if s2 == o}
        depth += 1
    got = {(r.subclass, r.superclass, r.depth) for r in graph.transitive_closure(df).collect()}
    assert got == want


@SETTINGS
@given(stays=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 90), st.integers(-5, 70)),
                      max_size=20),
       parts=st.integers(1, 5))
def test_occupancy_equals_day_by_day_count(spark, stays, parts):
    day0 = dt.date(2024, 1, 15)
    rows = [(i + 1, room, day0 + dt.timedelta(days=s), day0 + dt.timedelta(days=s + n))
            for i, (room, s, n) in enumerate(stays)]
    df = spark.createDataFrame(rows, "booking_id long, room_id long, check_in date, check_out date")
    rooms = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "room_id long, room_type_id long")
    types = spark.createDataFrame([(10, "Double"), (20, "Suite")], "room_type_id long, type_name string")
    nights = {}
    for _, room, ci, co in rows:
        if room not in (1, 2, 3):
            continue
        kind = 10 if room in (1, 2) else 20
        day = ci
        while day < co:
            cell = (kind, day.replace(day=1))
            nights[cell] = nights.get(cell, 0) + 1
            day += dt.timedelta(days=1)
    stays_per = {}
    for i, room, ci, co in rows:
        if room not in (1, 2, 3):
            continue
        kind = 10 if room in (1, 2) else 20
        months = {(ci + dt.timedelta(days=k)).replace(day=1) for k in range((co - ci).days)}
        for m in months:
            stays_per[(kind, m)] = stays_per.get((kind, m), 0) + 1
    got = {(r.room_type_id, r.month): (r.stays, r.occupied_nights)
           for r in occupancy_by_month(df.repartition(parts), rooms, types).collect()}
    assert got == {cell: (stays_per[cell], n) for cell, n in nights.items()}


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 9), st.integers(1, 4)), max_size=16),
       roots=st.lists(st.integers(0, 9), min_size=1, max_size=3, unique=True))
def test_descendant_pairs_equal_closure_model(spark, edges, roots):
    # Edges go from a lower to a higher node number, so no walk can loop.
    links = {(a, a + d) for a, d in edges}
    rows = [(None, r, "root") for r in roots] + [(a, b, "edge") for a, b in links]
    df = spark.createDataFrame(rows, "parent_id long, child_id long, relation_type string")
    below = {}
    for a, b in links:
        below.setdefault(a, set()).add(b)

    def reach(n):
        seen, todo = {n}, [n]
        while todo:
            for c in below.get(todo.pop(), ()):
                if c not in seen:
                    seen.add(c)
                    todo.append(c)
        return seen

    reached = set().union(*(reach(r) for r in roots))
    want = {(n, m) for n in reached for m in reach(n)}
    got = {(r.ancestor_id, r.node_id) for r in graph.descendant_pairs(df).collect()}
    assert got == want
