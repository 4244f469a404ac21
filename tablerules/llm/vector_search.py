"""Nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random directions whose entries are normally distributed, a
2-stable law, and cut into slots of equal width; the slots of a table's directions name a
bucket. A query visits the bucket it falls into and then others in the order in which they
are likeliest to hold its neighbours, judged by its distances from the slot borders. What
the tables' buckets hold is compared with the query exactly.

For the inner product, every vector gets one more component that makes all of them equally
long (and a query a zero), after which the nearest in distance has the largest product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerules.llm.common import keep

NEIGHBOURS = 20
TABLES, DIRECTIONS, WIDTH, PROBES = 2, 3, 1.5, 24
BLOCK = 4096             # vectors of a bucket that are compared at a time


class Hashing:
    """The tables' projections, for vectors of ``size`` components and at most ``longest``."""

    def __init__(self, size: int, longest: float, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.longest = longest
        self.turn = draw.normal(size=(TABLES, size + 1, DIRECTIONS))
        self.shift = draw.uniform(0, WIDTH, (TABLES, 1, DIRECTIONS))

    def slots(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Table by vector by direction: the slot number, with the place within the slot."""
        x = x / self.longest
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        if query:
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return (np.column_stack([x, rest]) @ self.turn + self.shift) / WIDTH


def _name(table: int, slots: tuple[int, ...]) -> str:
    return f"{table}:" + ",".join(map(str, slots))


def probes(place: np.ndarray, count: int) -> Iterator[tuple[int, ...]]:
    """The ``count`` likeliest slot combinations around ``place``. A slot's cost is the
    squared distance to its nearer border; combinations come in order of their sums."""
    home = np.floor(place).astype(int)
    choices = []
    for p, h in zip(place, home):
        near = [(max(0.0, h + d - p, p - h - d - 1) ** 2, h + d) for d in range(-4, 5)]
        choices.append(sorted(near))
    first = (0,) * len(place)
    heap, seen = [(0.0, first)], {first}
    for _ in range(count):
        if not heap:
            return
        cost, at = heapq.heappop(heap)
        yield tuple(int(c[i][1]) for c, i in zip(choices, at))
        for j, i in enumerate(at):
            after = (*at[:j], i + 1, *at[j + 1:])
            if i + 1 < len(choices[j]) and after not in seen:
                seen.add(after)
                heapq.heappush(heap, (cost - choices[j][i][0] + choices[j][i + 1][0], after))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _buckets(hashing, query: bool):
    """A row for each vector and bucket it lies in, or that it visits."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            places = hashing.value.slots(_matrix(batch.column("vector")), query)
            rows = [(_name(t, s), i) for t in range(TABLES) for i, p in enumerate(places[t])
                    for s in (probes(p, PROBES) if query else [tuple(np.floor(p).astype(int))])]
            for a in range(0, len(rows), 10_000):
                names, at = zip(*rows[a:a + 10_000])
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(names), part.column("id"), part.column("vector")],
                                                 ["bucket", "id", "vector"])
    return run


def _nearest(k: int):
    """The ``k`` best vectors of a block for each query of a block, equal ones by id."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            q, v = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
            q_ids, v_ids = (t.column("id").to_numpy() for t in (queries, vectors))
            for i in range(0, len(q), 256):
                rough = q[i:i + 256] @ v.T
                rough[q_ids[i:i + 256, None] == v_ids] = -np.inf
                least = np.partition(rough, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
                slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
                for j, (row, t) in enumerate(zip(rough, least - slack)):
                    at = np.flatnonzero((row >= t) & np.isfinite(row))
                    exact = np.einsum("ij,j->i", v[at], q[i + j])
                    best = np.lexsort((v_ids[at], -exact))[:k]
                    out.append((np.full(len(best), q_ids[i + j]), v_ids[at[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 3
        return pa.table([pa.array(c, t, safe=False) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])
    return run


def _compare(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Compare the queries and vectors that share a ``bucket``, in blocks of bounded size."""
    spark = queries.sparkSession
    blocks = keep(spark, vectors.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("v_blocks"))
                  .join(queries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("q_blocks")),
                        "bucket"), "blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        all_others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        return rows.join(blocks, "bucket").select("bucket", "id", "vector", mine, all_others).select(
            "bucket", "v_blocks", "q_blocks", "id", "vector")

    keys = ["bucket", "v_blocks", "q_blocks"]
    return (dealt(queries, "q_blocks", "v_blocks").groupBy(*keys)
            .cogroup(dealt(vectors, "v_blocks", "q_blocks").groupBy(*keys))
            .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))


def search(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest found of every vector with ``is_query``, by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Columns: query_id, rank from 1, vec_id,
    score. Equal scores are ranked by vec_id. Vectors that are null, all zero, of another
    length than most, or hold a null or non-finite component, and rows without an id, take
    no part. Repeated rows count once. Queries whose buckets hold fewer than ``k`` others
    are compared with all vectors.
    """
    spark = vectors.sparkSession
    good = vectors.select(F.col("vec_id").cast("long").alias("id"),
                          F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x <> 0)").dropDuplicates(["id"])
    good = keep(spark, good.withColumn("norm", F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x * x))), "vectors")
    common = (good.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"),
                                                               F.max("norm").alias("longest"))
              .orderBy(F.desc("n"), "size").first())
    size, longest = (common.size, common.longest) if common else (1, 1.0)
    good = good.where(F.size("vector") == size)
    hashing = spark.sparkContext.broadcast(Hashing(size, longest))
    rows = "bucket string, id long, vector array<double>"
    placed = good.select("id", "vector").mapInArrow(_buckets(hashing, False), rows)
    asked = good.where("asks").select("id", "vector")
    found = keep(spark, _compare(asked.mapInArrow(_buckets(hashing, True), rows), placed, k)
                 .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "neighbours")
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    few = keep(spark, asked.join(enough, asked.id == enough.query_id, "left_anti"), "lonely")
    if not few.isEmpty():
        every = F.lit("all").alias("bucket")
        rest = _compare(few.select(every, "id", "vector"), good.select(every, "id", "vector"), k)
        found = found.join(few, found.query_id == few.id, "left_anti").unionByName(rest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
