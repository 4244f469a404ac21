"""Near-duplicate documents by weighted MinHash.

A document is its set of five-word shingles, each weighted by how often it occurs and how
rare it is. Improved consistent weighted sampling draws samples that two documents share
with a probability equal to their weighted Jaccard similarity. Bands of samples become
bucket keys; texts that meet in a bucket are compared exactly, and the pairs that are
similar enough are joined into classes. Of two texts that meet, the samples are compared
first: pairs that share less than half of them are too far below the wanted similarity, and
so are pairs of which one text weighs much more than the other.

Equal texts are taken together first. All texts of a bucket are compared with its most
central one, which shares the most buckets with others: copies of a text lie around it.
Texts that are still apart from most of their bucket are then compared with every text of
it: pair by pair in a small bucket, and block by block as a product of matrices in a large
one. So copies of one text cost little, however many there are, and no two texts that meet
in a bucket stay uncompared, however large it is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import (LETTERS, WordHashes, keep, map_texts, mix, raw_texts,
                                   shingles, slices, summed_vector)
from tablerules.llm.components import connect

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 12, 4
RARITY = 0.2             # how much more a shingle of one text weighs than one of all
CELLS = 1 << 18          # of the table of document frequencies
SMALL = 50               # texts of a bucket that is compared pair by pair
BLOCK = 1000             # texts on either side of a block of a larger one
COLUMNS = 2048           # shingles of a block that are counted at once
SLICE_BYTES = 256 << 10
HELD_WORDS = 100_000     # whose hashes a task remembers
# Share of samples that a pair must have in common before its texts are compared. Of pairs
# that are 0.8 alike, about one in a million has fewer among 48.
AGREEING = 0.5


class Shingles:
    """A text's distinct shingles, sorted, and how often each occurs."""

    def __init__(self):
        self.hashes = WordHashes(HELD_WORDS)

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = np.sort(shingles(self.hashes.of(text.translate(LETTERS).split()), SHINGLE))
        if not len(found):
            return found, np.zeros(0, np.int64)
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        return found[first], np.diff(np.append(first, len(found)))


def _cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def _present():
    split = Shingles()
    return lambda texts: np.concatenate([_cells(split.of(t)[0]) for t in texts])


def rarity(docs: DataFrame) -> np.ndarray:
    """The weight of a shingle by its cell in a table of document frequencies: from 1 for
    shingles in every text to 1 + RARITY for the rarest. The narrow range keeps copies
    together when a few of their words are changed, which makes new, rare shingles."""
    seen = summed_vector(docs, CELLS, _present)
    top = np.log(max(2, seen.max(initial=0) + 1))
    return (1 + RARITY * (1 - np.log(seen + 1) / top)).astype(np.float32)


class Samples:
    """Consistent weighted samples. The random numbers of a shingle (two Gamma, one uniform
    per sample) are read from fixed tables at places that its hash decides."""

    def __init__(self, count: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.turn = draw.integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.r = draw.gamma(2, 1, 1 << 12).astype(np.float32)
        self.beta = draw.uniform(0, 1, 1 << 12).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, 1 << 16)).astype(np.float32)

    def of(self, found: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per sample, one column per text (its shingles begin at ``starts``): the
        smallest value, which stands for the sampled shingle and its quantised weight."""
        out = np.empty((len(self.turn), len(starts)), np.float32)
        log_weight = np.log(weights)
        for i, turn in enumerate(self.turn):
            x = found * turn
            x ^= x >> np.uint64(32)
            r = self.r[(x & np.uint64(4095)).astype(np.int32)]
            beta = self.beta[((x >> np.uint64(12)) & np.uint64(4095)).astype(np.int32)]
            value = self.log_c[(x >> np.uint64(48)).astype(np.int32)]
            value = value - r * (np.floor(log_weight / r + beta) - beta + 1)
            out[i] = np.minimum.reduceat(value, starts)
        return out


def _sketcher(rare: np.ndarray, bands: int, rows: int):
    split, samples = Shingles(), Samples(bands * rows)

    def work(texts: list[bytes]) -> list[list]:
        sets = [split.of(t) for t in texts]
        names = [hashlib.blake2b(b" ".join(t.translate(LETTERS).split()), digest_size=16).digest()
                 if len(s) else None for t, (s, _) in zip(texts, sets)]
        full = [i for i, (s, _) in enumerate(sets) if len(s)]
        keys: list[list] = [[] for _ in texts]
        marks: list[bytes] = [b""] * len(texts)
        total = np.zeros(len(texts))
        if full:
            found = np.concatenate([sets[i][0] for i in full])
            weights = np.concatenate([sets[i][1] for i in full]) * rare[_cells(found)]
            starts = np.cumsum([0] + [len(sets[i][0]) for i in full])[:-1]
            total[full] = np.add.reduceat(weights, starts)
            drawn = samples.of(found, weights.astype(np.float32), starts).view(np.uint32)
            drawn = drawn.astype(np.uint64)
            for i, k in zip(full, (mix(drawn) >> np.uint64(56)).astype(np.uint8).T):
                marks[i] = k.tobytes()
            drawn = drawn.reshape(bands, rows, len(full))
            key = np.arange(1, bands + 1, dtype=np.uint64)[:, None] + np.zeros_like(drawn[:, 0])
            for j in range(rows):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + drawn[:, j])
            for i, k in zip(full, key.T.astype(np.int64).tolist()):
                keys[i] = k
        return [names, keys, marks, total]

    return work


def _agreeing(batches):
    """The pairs whose samples, one byte of each, agree often enough."""
    for batch in batches:
        if batch.num_rows:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                          for c in ("marks", "others"))
            near = (one == other).mean(axis=1) >= AGREEING
            yield batch.select(["a", "b"]).filter(pa.array(near))


def _similarity(table):
    """The weighted Jaccard similarity of ``text`` and ``other``."""
    def run(batches):
        split, rare = Shingles(), table.value
        last: tuple = (None, None)
        for batch in batches:
            for part in slices(batch, "text", 8 * SLICE_BYTES):
                out = []
                for a, b in zip(raw_texts(part, "text"), raw_texts(part, "other")):
                    if b != last[0]:
                        last = (b, split.of(b))
                    (x, n), (y, m) = split.of(a), last[1]
                    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                    n, m = n * rare[_cells(x)], m * rare[_cells(y)]
                    both = np.minimum(n[i], m[j]).sum()
                    out.append(float(both / max(n.sum() + m.sum() - both, 1e-9)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(out)], ["a", "b", "similarity"])
    return run


def _spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Of the true places (row, column), enough to connect all that they connect."""
    places, across = [], np.ascontiguousarray(near.T)
    rows, columns = np.ones(len(near), bool), np.ones(len(across), bool)  # not reached yet
    for first in range(len(near)):
        todo = [first] if rows[first] else []
        rows[first] = False
        while todo:
            i = todo.pop()
            new = np.flatnonzero(near[i] & columns)
            columns[new] = False
            for j in new.tolist():
                more = np.flatnonzero(across[j] & rows).tolist()
                rows[more] = False
                places += [(i, j), *((k, j) for k in more)]
                todo += more
    return places


def _block_links(table, similarity: float):
    """Links (a, b) that connect the ``apart`` texts of a block with all texts of the block
    that are similar enough to them, directly or by way of each other."""
    split = Shingles()

    def run(block: pa.Table) -> pa.Table:
        ids, apart = block.column("id").to_numpy(), np.flatnonzero(block.column("apart").to_numpy())
        sets = [split.of(t) for t in raw_texts(block, "text")]
        found, times = (np.concatenate(x) for x in zip(*sets))
        # The second, third ... occurrence of a shingle in a text counts as one of its own.
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        weights = np.repeat(table.value[_cells(found)], times).astype(np.float64)
        found = np.repeat(found, times) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        owner = np.repeat(np.arange(len(sets)), [n.sum() for _, n in sets])
        total = np.bincount(owner, weights, len(sets))

        order = np.argsort(found)
        found, owner, weights = found[order], owner[order], weights[order]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        size = np.diff(np.append(first, len(found)))
        common = np.repeat(size > 1, size)  # shingles of one text are in no intersection
        owner, weights, size = owner[common], weights[common], size[size > 1]
        ends = np.concatenate([[0], np.cumsum(size)])
        both = np.zeros((len(apart), len(sets)))
        for i in range(0, len(size), COLUMNS):
            n = size[i:i + COLUMNS]
            a, b = ends[i], ends[i + len(n)]
            held = np.zeros((len(sets), len(n)))
            held[owner[a:b], np.repeat(np.arange(len(n)), n)] = 1
            both += (held[apart] * weights[ends[i:i + len(n)]]) @ held.T
        near = both / np.maximum(total[apart, None] + total - both, 1e-9) >= similarity
        places = np.array(_spanning(near), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[apart[places[:, 0]]], "b": ids[places[:, 1]]})

    return run


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the smallest doc_id of the
    documents that are linked by a chain of near duplicates; its own if there are none.

    Words are separated by white space, A-Z lower-cased. Texts of fewer than five words are
    one shingle. Null and empty texts have no duplicates. Rows without a doc_id are left
    out; repeated rows give one row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rare = spark.sparkContext.broadcast(rarity(docs))
    sketches = keep(spark, map_texts(
        docs, "name binary, keys array<long>, marks binary, total double", lambda: _sketcher(rare.value, bands, rows),
        drop=("text",), limit=SLICE_BYTES), "sketches")
    texts = keep(spark, sketches.where("name is not null").groupBy("name").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("marks").alias("marks"),
        F.first("total").alias("total")), "texts")

    met = texts.select("id", F.explode("keys").alias("key"))
    shared = keep(spark, met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    met = keep(spark, met.join(shared, "key"), "met")
    centre = met.groupBy("id").agg(F.sum("n").alias("centre"))
    met = keep(spark, met.join(centre, "id"), "buckets")
    # Both sides grow with the table, so they are joined by sorting whatever its size.
    found = met.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    body = docs.join(found, "doc_id", "left_semi")
    body = keep(spark, body.dropDuplicates(["doc_id"]), "candidates")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        one = texts.select(F.col("id").alias("a"), "marks", "total")
        other = texts.select(F.col("id").alias("b"), F.col("marks").alias("others"), F.col("total").alias("weight"))
        # No more than the lighter text can be common to both. The margin covers rounding.
        sampled = pairs.distinct().join(one, "a").join(other, "b").where(
            F.least("total", "weight") >= (similarity - 1e-6) * F.greatest("total", "weight"))
        pairs = keep(spark, sampled.select("a", "b", "marks", "others").mapInArrow(
            _agreeing, "a long, b long"), "pairs")
        both = (pairs.join(body.select(F.col("doc_id").alias("a"), "text"), "a")
                .join(body.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))
        measured = both.select("a", "b", "text", "other").mapInArrow(
            _similarity(rare), "a long, b long, similarity double")
        return keep(spark, measured.where(F.col("similarity") >= similarity).select("a", "b"), "links")

    def pair(one: str, other: str) -> tuple:
        return F.greatest(one, other).alias("a"), F.least(one, other).alias("b")

    middle = met.groupBy("key").agg(F.max_by("id", F.struct("centre", "id")).alias("pivot"))
    links = similar(met.join(keep(spark, middle, "middle"), "key").where("id <> pivot")
                    .select(*pair("id", "pivot")))
    placed = keep(spark, met.join(connect(links), "id", "left").select(
        "key", "id", "n", F.coalesce("class", "id").alias("class")), "placed")
    parts = placed.groupBy("key", "class").agg(F.count("*").alias("size"))
    main = keep(spark, parts.groupBy("key").agg(
        F.count("*").alias("classes"), F.max("size").alias("most"),
        F.max_by("class", F.struct("size", "class")).alias("main")).where("classes > 1"), "main")
    split = keep(spark, placed.join(main, "key").withColumn("apart", F.expr("class <> main")), "split")
    few = split.where(F.col("n") <= SMALL)
    others = few.select("key", F.col("id").alias("with"), F.col("class").alias("their"))
    pairs = few.where("apart").join(others, "key").where("class <> their").select(*pair("id", "with"))

    # The texts apart are dealt over the rows of a grid, and all texts over its columns.
    rows, columns = F.ceil((F.col("n") - F.col("most")) / BLOCK), F.ceil(F.col("n") / BLOCK)
    many = split.where(F.col("n") > SMALL)
    every = F.sequence(F.lit(0).cast("long"), columns - 1), F.sequence(F.lit(0).cast("long"), rows - 1)
    grid = (many.where("apart").select("key", "id", "apart", F.pmod(F.xxhash64("id"), rows).alias("row"),
                                       F.explode(every[0]).alias("column"))
            .unionByName(many.select("key", "id", F.lit(False).alias("apart"), F.explode(every[1]).alias("row"),
                                     F.pmod(F.xxhash64("id", F.lit(1)), columns).alias("column"))))
    grid = keep(spark, grid.groupBy("key", "row", "column", "id").agg(F.max("apart").alias("apart")), "grid")
    blocks = grid.join(body.select(F.col("doc_id").alias("id"), "text"), "id")
    within = keep(spark, blocks.groupBy("key", "row", "column").applyInArrow(
        _block_links(rare, similarity), "a long, b long").where("a <> b").distinct(), "within")
    classes = connect(links.unionByName(similar(pairs)).unionByName(within))
    named = texts.select("name", "id").join(classes, "id", "left").select(
        "name", F.coalesce("class", "id").alias("class_id"))
    return (sketches.select("doc_id", "name").join(keep(spark, named, "classes"), "name", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest
    id; columns unchanged. Rows without a doc_id stay; of repeated ids one row stays."""
    spark = docs.sparkSession
    first = keep(spark, find_near_duplicates(docs).where("doc_id = class_id").select("doc_id"), "firsts")
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
