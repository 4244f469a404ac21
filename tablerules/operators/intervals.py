"""Interval operators over half-open date ranges ``[start, end)`` grouped by a key
(a room): overlapping pairs, first-come-first-served admission, and guarded updates.

Overlap is strict and applied as written, also to ranges whose end is not after
their start: ``a.start < b.end and a.end > b.start``.

Scale design
------------
* Pairs come from an equi-join on ``(key, block of time)``, with blocks about as long as
  the ranges that look into them. A busy key is split by time, each pair is produced exactly
  once, and the rows compared follow the number of overlapping pairs.
* Admission is sequential by nature (a rejected request blocks nothing, so each
  decision depends on earlier ones). Ranges are first cut into *clusters*: maximal
  runs of a key whose spans chain together. Ranges of different clusters can never
  overlap, so clusters are decided independently, in parallel; a range alone in its
  cluster is accepted without leaving the JVM. Only multi-range clusters go to a
  grouped pandas function that replays them in arrival order. A cluster too large for one
  task is cut into blocks of time, which are replayed side by side in rounds.
* Cluster boundaries come from running aggregates per key; a key too large for one
  task is scanned in time ranges (``operators.prefix``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerules.operators.prefix import heaviest, plan_buckets, running
from tablerules.session import workspace

_NO_ID = np.iinfo(np.int64).max

# Decided rows that a task holds before it hands them on.
_ROWS_OUT = 10_000

# What is known of a request. FREE: nothing in one block speaks against it.
REFUSED, OPEN, ACCEPTED, FREE = -1, 0, 1, 2

# Chained ranges that one task replays; more are replayed in blocks of BLOCK_ROWS.
MAX_CLUSTER = 200_000
BLOCK_ROWS = 50_000


def _day(c: str):
    return F.unix_date(F.col(c))


def overlap_pairs(df: DataFrame, key: str = "room_id", start: str = "check_in",
                  end: str = "check_out", id_col: str = "booking_id") -> DataFrame:
    """Every unordered pair of rows with the same ``key`` whose ranges overlap:
    ``(key, <id>_a, <id>_b)`` with ``<id>_a < <id>_b``.

    Of two overlapping ranges, the later one starts within the earlier. So each range looks
    for starts in blocks of time about as long as itself, of which it touches one or two, and
    each start is listed once for every block length that ranges of its key have.
    """
    base = df.select(key, id_col, start, end).where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull())
    base = (base.withColumn("_lo", F.least(_day(start), _day(end)))
            .withColumn("_last", F.greatest(F.col("_lo"), _day(start) - 1, _day(end) - 1))
            .withColumn("_size", F.length(F.bin(F.col("_last") - F.col("_lo")))))
    sizes = base.groupBy(F.col(key).alias("r_key")).agg(F.collect_set("_size").alias("_sizes"))
    left = base.select(*[F.col(c).alias(f"l_{c}") for c in (key, id_col, start, end, "_lo")], "_size",
                       F.explode(F.expr("sequence(shiftright(_lo, _size), shiftright(_last, _size))"))
                       .alias("_block"))
    right = (base.select(*[F.col(c).alias(f"r_{c}") for c in (key, id_col, start, end, "_lo")])
             .join(sizes, F.col(f"r_{key}") == F.col("r_key"))
             .withColumn("_size", F.explode("_sizes")).drop("r_key", "_sizes")
             .withColumn("_block", F.expr("shiftright(r__lo, _size)")))
    later = ((F.col("r__lo") > F.col("l__lo"))
             | ((F.col("r__lo") == F.col("l__lo")) & (F.col(f"r_{id_col}") > F.col(f"l_{id_col}"))))
    overlap = ((F.col(f"l_{start}") < F.col(f"r_{end}")) & (F.col(f"l_{end}") > F.col(f"r_{start}")))
    pairs = left.join(right, (F.col(f"l_{key}") == F.col(f"r_{key}")) & (left["_size"] == right["_size"])
                      & (left["_block"] == right["_block"]) & later & overlap, "inner")
    a = F.least(F.col(f"l_{id_col}"), F.col(f"r_{id_col}"))
    b = F.greatest(F.col(f"l_{id_col}"), F.col(f"r_{id_col}"))
    return pairs.select(F.col(f"l_{key}").alias(key), a.alias(f"{id_col}_a"),
                        b.alias(f"{id_col}_b"))


def with_clusters(df: DataFrame, key: str, lo: str, hi: str, id_col: str,
                  reach: int = 0, most: int | None = None) -> DataFrame:
    """Add ``_cluster`` (per key) and ``_csize``: rows whose spans ``[lo, hi + reach)``
    chain together share a cluster. ``lo``/``hi`` are day numbers. A key too large
    for one task is scanned in ranges of ``lo``; ``most`` is the size of the largest, if known."""
    bucket = plan_buckets(df, [key], lo, most=most)
    out = running(df, F.col(hi) + reach, "max", "_reach_before", [lo, id_col], bucket,
                  [key], inclusive=False)
    starts = F.when(F.col("_reach_before").isNull() | (F.col(lo) >= F.col("_reach_before")),
                    F.lit(1)).otherwise(F.lit(0))
    out = out.withColumn("_starts", starts)
    out = running(out, F.col("_starts"), "sum", "_cluster", [lo, id_col], bucket, [key])
    sizes = out.groupBy(key, "_cluster").agg(F.count(F.lit(1)).alias("_csize"))
    return out.join(sizes, [key, "_cluster"], "left").drop("_reach_before", "_starts")


def _replay_admission(s: np.ndarray, e: np.ndarray, ids: np.ndarray, prio: np.ndarray,
                      known: np.ndarray | None = None, shared: np.ndarray | None = None
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replay ranges already sorted in arrival order with stored rows first.

    Stored rows (``prio`` 0) are taken as they are; a request (``prio`` 1) is refused when
    it overlaps an accepted row. Ranges whose end is after their start mark the days they
    cover in arrays holding the smallest covering id, so such a request is checked with
    slice minima. Other ranges are few; they are checked with the overlap formula.

    When the ranges are one block of a larger whole, ``known`` holds earlier verdicts and
    ``shared`` tells which rows lie in other blocks too. A request then stays ``OPEN`` while
    an earlier open one overlaps it, and a shared one is only ``FREE`` as far as this block
    can tell. Returns verdicts and the smallest stored and requested ids that a request
    overlaps among the accepted rows before it (``_NO_ID`` for none).
    """
    n = len(s)
    known = np.zeros(n, np.int8) if known is None else known
    shared = np.zeros(n, bool) if shared is None else shared
    day0, days = int(min(s.min(), e.min())), int(max(s.max(), e.max()))
    cover = np.full((2, days - day0 + 1), _NO_ID, dtype=np.int64)
    waiting = np.zeros(days - day0 + 1, dtype=bool)
    # Start, end and id of the other rows met so far: stored, requested, and open ones.
    proper: tuple[list, list, list] = ([], [], [])
    reverse: tuple[list, list, list] = ([], [], [])
    verdict = np.zeros(n, dtype=np.int8)
    conflict = np.full((2, n), _NO_ID, dtype=np.int64)

    def least(rows: list[tuple[int, int, int]], start: int, end: int) -> int:
        if not rows:
            return _NO_ID
        r = np.asarray(rows, dtype=np.int64)
        return int(r[(start < r[:, 1]) & (end > r[:, 0]), 2].min(initial=_NO_ID))

    for i in range(n):
        si, ei, ii, kind = int(s[i]), int(e[i]), int(ids[i]), int(prio[i])
        span, blocked, later = slice(si - day0, ei - day0), False, False
        if kind:
            if ei > si:
                hits = cover[:, span].min(axis=1)
                later = bool(waiting[span].any()) or least(reverse[2], si, ei) != _NO_ID
                if reverse[0] or reverse[1]:
                    hits = np.minimum(hits, [least(reverse[0], si, ei), least(reverse[1], si, ei)])
            else:
                hits = np.array([least(p, si, ei) for p in proper[:2]])
                later = least(proper[2], si, ei) != _NO_ID
            conflict[:, i] = hits
            blocked = bool((hits != _NO_ID).any())
        v = int(known[i]) or (REFUSED if blocked else OPEN if later else FREE if shared[i] else ACCEPTED)
        verdict[i] = v
        if v == REFUSED:
            continue
        kind = kind if v == ACCEPTED else 2
        (proper if ei > si else reverse)[kind].append((si, ei, ii))
        if ei > si and kind == 2:
            waiting[span] = True
        elif ei > si:
            np.minimum(cover[kind, span], ii, out=cover[kind, span])
    return verdict, conflict[0], conflict[1]


def _admission_frame(ids, keys, verdict, by_stored, by_request) -> pd.DataFrame:
    def ids_or_null(x: np.ndarray) -> pd.Series:
        return pd.Series(np.where(x == _NO_ID, 0, x), dtype="Int64").mask(x == _NO_ID)
    return pd.DataFrame({"_id": ids, "_key": keys, "verdict": verdict.astype(np.int32),
                         "by_stored": ids_or_null(by_stored), "by_request": ids_or_null(by_request)})


def _clusters_in_order(batches: Iterator[pd.DataFrame], columns: list[str]
                       ) -> Iterator[dict[str, np.ndarray]]:
    """Regroup a partition sorted by ``(_key, _cluster)`` into one set of column
    arrays per cluster; a cluster cut by an Arrow batch boundary is carried into the
    next batch."""
    carry: dict[str, np.ndarray] | None = None
    for pdf in batches:
        cols = {c: pdf[c].to_numpy() for c in ["_key", "_cluster", *columns]}
        if carry is not None:
            cols = {c: np.concatenate([carry[c], cols[c]]) for c in cols}
        n = len(cols["_key"])
        if n == 0:
            continue
        k, c = cols["_key"], cols["_cluster"]
        cuts = np.flatnonzero((k[1:] != k[:-1]) | (c[1:] != c[:-1])) + 1
        starts = np.r_[0, cuts]
        ends = np.r_[cuts, n]
        for lo, hi in zip(starts[:-1], ends[:-1]):
            yield {name: arr[lo:hi] for name, arr in cols.items()}
        carry = {name: arr[starts[-1]:] for name, arr in cols.items()}
    if carry is not None and len(carry["_key"]):
        yield carry


def _admit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decisions for the clusters of a partition, handed on every ``_ROWS_OUT`` rows."""
    done: list[tuple[np.ndarray, ...]] = []
    held = 0
    for g in _clusters_in_order(batches, ["_id", "_s", "_e", "_prio", "_known", "_shared"]):
        prio = g["_prio"].astype(np.int64)
        found = _replay_admission(g["_s"].astype(np.int64), g["_e"].astype(np.int64),
                                  g["_id"].astype(np.int64), prio, g["_known"].astype(np.int8),
                                  g["_shared"].astype(bool))
        keep = prio == 1
        done.append((g["_id"][keep].astype(np.int64), g["_key"][keep].astype(np.int64),
                     *(x[keep] for x in found)))
        held += len(prio)
        if held >= _ROWS_OUT:
            yield _admission_frame(*map(np.concatenate, zip(*done)))
            done, held = [], 0
    if done:
        yield _admission_frame(*map(np.concatenate, zip(*done)))


_DECISION = "_id long, _key long, verdict int, by_stored long, by_request long"


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Decisions for keys whose ranges chain together in more rows than one task should replay.

    The days of a key are cut into blocks that hold about ``BLOCK_ROWS`` starts each, counted
    exactly, and a range is listed in every block it touches. In each round all blocks are
    replayed side by side as far as they can tell; a request in several blocks is refused when
    one of them refuses it, and accepted when nothing speaks against it in any. The earliest
    open request is always decided, so the rounds end; each works on the blocks that still
    hold open requests. A last pass with all verdicts known finds the conflicts.
    """
    workspace(rows.sparkSession)
    by_day = Window.partitionBy("_key").orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_key", "_lo").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_b", F.floor(F.coalesce(F.sum("_n").over(by_day), F.lit(0)) / BLOCK_ROWS))
              .groupBy("_key", "_b").agg(F.min("_lo").alias("_from"))
              .groupBy("_key").agg(F.sort_array(F.collect_list("_from")).alias("_starts")))
    last = F.when(F.col("_e") > F.col("_s"), F.col("_e") - 1).otherwise(F.col("_lo"))
    first, final = (F.size(F.filter("_starts", lambda x, d=d: x <= d)) for d in (F.col("_lo"), last))
    spread = (rows.drop("_cluster").join(starts, "_key")
              .withColumn("_shared", final > first)
              .withColumn("_cluster", F.explode(F.sequence(first, final)))
              .select("_key", "_cluster", "_id", "_s", "_e", "_ord", "_prio", "_shared").checkpoint())

    def replay(part: DataFrame) -> DataFrame:
        return by_cluster(part, ["_prio", "_ord", "_id"]).mapInPandas(_admit_partition, _DECISION)

    requests = spread.where("_prio = 1")
    known = requests.select("_id", F.lit(OPEN).alias("_known")).distinct()
    while True:
        todo = known.where(F.col("_known") == OPEN)
        active = requests.join(todo, "_id", "left_semi").select("_key", "_cluster").distinct()
        part = spread.join(active, ["_key", "_cluster"], "left_semi")
        verdict = F.min("verdict")
        new = (replay(_with_known(part, known)).groupBy("_id").agg(
            F.when(verdict > OPEN, F.lit(ACCEPTED)).otherwise(verdict).alias("_new")))
        known = (known.join(new, "_id", "left").select("_id", F.when(
            F.col("_known") == OPEN, F.col("_new")).otherwise(F.col("_known")).alias("_known")).checkpoint())
        if known.where(F.col("_known") == OPEN).isEmpty():
            break
    return replay(_with_known(spread, known)).groupBy("_id", "_key").agg(
        *[F.min(c).alias(c) for c in ("verdict", "by_stored", "by_request")])


def _with_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with the verdicts on their requests; stored rows have none."""
    asked = F.when(F.col("_prio") == 1, F.col("_id"))
    return (rows.withColumn("_asked", asked).join(known.withColumnRenamed("_id", "_asked"), "_asked", "left")
            .withColumn("_known", F.coalesce("_known", F.lit(OPEN))).drop("_asked"))


def by_cluster(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows of multi-row clusters, hash-partitioned by cluster and sorted so each
    cluster is contiguous and in replay order inside its partition.

    The partition count is explicit (at least the cluster's cores, or the shuffle
    setting when larger) so the Python replay is spread over every core instead of
    being coalesced into a few large partitions."""
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (rows.repartition(n, "_key", "_cluster")
            .sortWithinPartitions("_key", "_cluster", *order))


def _overlaps_nothing(*columns: str) -> Column:
    """Whether a stay lacks its room or a date; no comparison with another holds then."""
    return F.greatest(*[F.col(c).isNull() for c in columns])


def decide_requests(requests: DataFrame, existing: DataFrame | None = None,
                    key: str = "room_id", start: str = "check_in", end: str = "check_out",
                    id_col: str = "booking_id", order: str | Column | None = None,
                    existing_id: str | None = None) -> DataFrame:
    """First come, first served admission of ``requests`` in ``order`` (default: id), then id.

    A request is refused when it overlaps an ``existing`` row of its key or an earlier
    accepted request; refused requests block nothing. A request without a key or a date
    overlaps nothing and is accepted. One row per request: id, key, ``accepted``, and
    ``by_stored`` and ``by_request``, the smallest ids among the existing rows and the earlier
    accepted requests that it overlaps.
    """
    order = F.col(order or id_col) if not isinstance(order, Column) else order

    def prep(df: DataFrame, prio: int, name: str, place: Column) -> DataFrame:
        return df.select(F.col(name).alias("_id"), F.col(key).alias("_key"),
                         _day(start).alias("_s"), _day(end).alias("_e"),
                         place.cast("long").alias("_ord"), F.lit(prio).alias("_prio"))

    rows = prep(requests, 1, id_col, order)
    if existing is not None:
        rows = prep(existing, 0, existing_id or id_col, F.lit(0)).unionByName(rows)
    rows = (rows.withColumn("_lo", F.least("_s", "_e"))
            .withColumn("_hi", F.greatest("_s", "_e")))
    free = _overlaps_nothing("_key", "_s", "_e")
    unplaced = rows.where(free & (F.col("_prio") == 1))
    rows = rows.where(~free)
    most = heaviest(rows, ["_key"])
    rows = with_clusters(rows, "_key", "_lo", "_hi", "_id", most=most)
    large = []
    if most > MAX_CLUSTER:
        workspace(rows.sparkSession)
        rows = rows.checkpoint()
        chained = rows.where(F.col("_csize") > MAX_CLUSTER)
        if not chained.isEmpty():
            large, rows = [_in_blocks(chained)], rows.where(F.col("_csize") <= MAX_CLUSTER)
    nothing = F.lit(None).cast("long")
    alone = (rows.where((F.col("_csize") == 1) & (F.col("_prio") == 1)).select("_id", "_key")
             .unionByName(unplaced.select("_id", "_key"))
             .select("_id", "_key", F.lit(ACCEPTED).alias("verdict"), nothing.alias("by_stored"),
                     nothing.alias("by_request")))
    crowded = by_cluster(rows.where(F.col("_csize") > 1)
                         .select("_key", "_cluster", "_id", "_s", "_e", "_ord", "_prio",
                                 F.lit(OPEN).alias("_known"), F.lit(False).alias("_shared")),
                         ["_prio", "_ord", "_id"]).mapInPandas(_admit_partition, _DECISION)
    return reduce(DataFrame.unionByName, [alone, crowded, *large]).select(
        F.col("_id").alias(id_col), F.col("_key").alias(key),
        (F.col("verdict") == ACCEPTED).alias("accepted"), "by_stored", "by_request")


def admit_intervals(requests: DataFrame, existing: DataFrame | None = None,
                    key: str = "room_id", start: str = "check_in", end: str = "check_out",
                    id_col: str = "booking_id", order: str | None = None) -> DataFrame:
    """Admission as in :func:`decide_requests`, where stored rows and requests are numbered
    together: ``(id, key, accepted, conflict_<id>)`` with the smallest conflicting id."""
    return decide_requests(requests, existing, key, start, end, id_col, order).select(
        id_col, key, "accepted", F.least("by_stored", "by_request").alias(f"conflict_{id_col}"))


# The day number of a missing end: before every start, so it blocks nothing.
NO_END = -(1 << 30)


class _MaxTree:
    """Segment tree of maxima over fixed positions with point updates."""

    def __init__(self, values: np.ndarray):
        n = 1
        while n < len(values):
            n *= 2
        self.n = n
        self.t = np.full(2 * n, np.iinfo(np.int64).min, dtype=np.int64)
        self.t[n:n + len(values)] = values
        for i in range(n - 1, 0, -1):
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])

    def set(self, pos: int, value: int) -> None:
        i = pos + self.n
        self.t[i] = value
        i //= 2
        while i:
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])
            i //= 2

    def max(self, lo: int, hi: int) -> int:
        """Maximum over positions ``[lo, hi)``."""
        res = np.iinfo(np.int64).min
        lo += self.n
        hi += self.n
        while lo < hi:
            if lo & 1:
                res = max(res, self.t[lo])
                lo += 1
            if hi & 1:
                hi -= 1
                res = max(res, self.t[hi])
            lo //= 2
            hi //= 2
        return int(res)


def _replay_guard(s: np.ndarray, e: np.ndarray, order: np.ndarray, upd: np.ndarray,
                  new_e: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replay the updates of one cluster whose rows are sorted by start.

    An update moves the end of its row to ``new_e``; in ``order`` it is rejected when
    the new range overlaps any other row of the cluster as it currently stands. The
    rows with ``start < new end`` are a prefix of the start order, and a max-tree over
    current ends tells whether one of them ends after the updated row's start.
    Returns ``(positions, accepted, resulting end)`` for the updates, in replay order.
    """
    e = e.copy()
    tree = _MaxTree(e)
    todo = np.flatnonzero(upd)
    todo = todo[np.argsort(order[todo], kind="stable")]
    ok = np.zeros(len(todo), dtype=bool)
    ends = np.zeros(len(todo), dtype=np.int64)
    for j, pos in enumerate(todo):
        pos = int(pos)
        si, ne = int(s[pos]), int(new_e[pos])
        p = int(np.searchsorted(s, ne, side="left"))
        if pos < p:
            hit = tree.max(0, pos) > si or tree.max(pos + 1, p) > si
        else:
            hit = tree.max(0, p) > si
        if not hit:
            e[pos] = ne
            tree.set(pos, ne)
        ok[j] = not hit
        ends[j] = e[pos]
    return todo, ok, ends


def _guard_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, oks, ends = [], [], []
    for g in _clusters_in_order(batches, ["_id", "_s", "_e", "_ord", "_upd", "_new_e"]):
        pos, ok, end = _replay_guard(g["_s"].astype(np.int64), g["_e"].astype(np.int64),
                                     g["_ord"].astype(np.int64), g["_upd"].astype(bool),
                                     g["_new_e"].astype(np.int64))
        ids.append(g["_id"][pos].astype(np.int64))
        oks.append(ok)
        ends.append(end)
    if ids:
        yield pd.DataFrame({"_id": np.concatenate(ids), "accepted": np.concatenate(oks),
                            "_end": np.concatenate(ends)})


def guard_updates(table: DataFrame, is_update, new_end, key: str = "room_id",
                  start: str = "check_in", end: str = "check_out",
                  id_col: str = "booking_id", order: str | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply end-date updates to stored ranges one at a time in ``order``.

    ``is_update`` marks the rows asking for a change and ``new_end`` gives the end they
    ask for. An update is rejected when its new range overlaps another row of the
    same key as that row stands at the time; the row's own old range never blocks
    it. Returns ``(decisions, table_after)``: decisions are ``(id, accepted, end)``.
    """
    order = order or id_col
    rows = table.select(F.col(id_col).alias("_id"), F.col(key).alias("_key"),
                        _day(start).alias("_s"), _day(end).alias("_e"),
                        F.col(order).cast("long").alias("_ord"),
                        F.coalesce(is_update, F.lit(False)).alias("_upd"),
                        F.unix_date(new_end).alias("_new_e"))
    rows = (rows.withColumn("_lo", F.least("_s", "_e", "_new_e"))
            .withColumn("_hi", F.greatest("_s", "_e", "_new_e")))
    free = F.when(F.col("_upd"), _overlaps_nothing("_key", "_s", "_new_e")).otherwise(
        _overlaps_nothing("_key", "_s", "_e"))
    unplaced = rows.where(free & F.col("_upd"))
    rows = with_clusters(rows.where(~free).withColumn("_e", F.coalesce("_e", F.lit(NO_END))),
                         "_key", "_lo", "_hi", "_id")
    alone = (rows.where((F.col("_csize") == 1) & F.col("_upd")).select("_id", "_new_e")
             .unionByName(unplaced.select("_id", "_new_e"))
             .select("_id", F.lit(True).alias("accepted"), F.col("_new_e").alias("_end")))
    crowded = by_cluster(rows.where(F.col("_csize") > 1)
                         .select("_key", "_cluster", "_id", "_s", "_e", "_ord", "_upd", "_new_e"),
                         ["_s", "_id"])
    crowded = crowded.mapInPandas(_guard_partition, "_id long, accepted boolean, _end long")
    decisions = (alone.unionByName(crowded)
                 .select(F.col("_id").alias(id_col), "accepted",
                         F.date_from_unix_date(F.nullif("_end", F.lit(NO_END))).alias(end)))
    return decisions, apply_end_changes(table, decisions, id_col, end)


def apply_end_changes(table: DataFrame, decisions: DataFrame, id_col: str = "booking_id",
                      end: str = "check_out") -> DataFrame:
    """The table with the ends of accepted updates replaced."""
    changed = decisions.where("accepted").select(F.col(id_col).alias("_cid"),
                                                 F.col(end).alias("_new"))
    return (table.join(changed, table[id_col] == changed["_cid"], "left")
            .withColumn(end, F.coalesce(F.col("_new"), F.col(end)))
            .select(*table.columns))
