"""Removal of long passages that occur more than once in the corpus.

The windows of each document are dealt to shards by their anchor, the smallest hash among
the short word sequences inside a window: equal windows have equal anchors, and neighbours
mostly share theirs, so whole runs of windows travel together. Runs whose anchor occurs once
are done; equal runs are sent once. Each shard builds a compressed full-text index of its
runs and streams them through it to find the windows that occur at a second place.
"""

from __future__ import annotations



import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import WordHashes, keep, mix, raw_texts, shingles, slices
from tablerules.llm.fm_index import repeated_windows

WINDOW, ANCHOR = 35, 6
SHARD_WORDS = 1_500_000
ODD = np.uint64(0x9E3779B97F4A7C15)
UNODD = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


class Runs:
    """Splits a document's windows into runs with a common anchor."""

    def __init__(self, window: int):
        self.window, self.hashes = window, WordHashes()
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Per run: anchor, hash of its words, first word and number of words."""
        words = self.hashes.of(text.split())
        n = len(words)
        if n < self.window:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        near = shingles(words, ANCHOR)
        anchor = _smallest(near, self.window - ANCHOR + 1)
        # A run also ends where its anchor is left behind and occurs again further on.
        left = (anchor[1:] != anchor[:-1]) | (near[:len(anchor) - 1] == anchor[:-1])
        start = np.flatnonzero(np.concatenate([[True], left]))
        size = np.diff(np.append(start, len(anchor))) + self.window - 1
        if len(self.up) <= n:
            self.up = np.cumprod(np.full(2 * n, ODD), dtype=np.uint64)
            self.down = np.cumprod(np.full(2 * n, UNODD), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[:n], dtype=np.uint64)])
        body = mix((sums[start + size] - sums[start]) * self.down[start] + size.astype(np.uint64))
        return anchor[start].view(np.int64), body.view(np.int64), start, size


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches):
        split = Runs(window)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [split.of(t) for t in raw_texts(part, "text")]
                doc = np.repeat(part.column("doc").to_numpy(), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(doc, pa.int64()), pa.array(columns[2], pa.int32()),
                     pa.array(columns[3], pa.int32())], ["anchor", "body", "doc", "start", "size"])

    return docs.mapInArrow(run, "anchor long, body long, doc long, start int, size int")


def _words(batches):
    """The words of the wanted runs of each document."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for text, runs in zip(raw_texts(part, "text"), part.column("runs").to_pylist()):
                words = text.split()
                rows += [(r["anchor"], r["body"], r["n"], b" ".join(words[r["start"]:r["start"] + r["size"]]))
                         for r in runs]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "body", "n", "words"])


def _search(window: int):
    """Index all runs of a shard and report the repeated parts of each."""
    def run(batches):
        bodies, copies, texts, lengths, ids = [], [], [], [], {}
        for batch in batches:
            bodies.append(batch.column("body").to_numpy())
            copies.append(batch.column("n").to_numpy())
            for text in raw_texts(batch, "words"):
                words = text.split()
                texts.append(np.array([ids.setdefault(w, len(ids) + 1) for w in words], np.int32))
                lengths.append(len(words))
        if not bodies:
            return
        lengths = np.array(lengths)
        text = np.concatenate(texts).astype(np.int64)
        del texts
        found = repeated_windows(text, lengths, window)
        bodies, copies = np.concatenate(bodies), np.concatenate(copies)
        begin = np.cumsum(lengths) - lengths
        run_of = np.repeat(np.arange(len(lengths)), lengths)
        inside = np.arange(len(text)) - begin[run_of] <= lengths[run_of] - window
        found = (found | (copies[run_of] > 1)) & inside
        edge = np.diff(np.concatenate([[0], (found).astype(np.int8), [0]]))
        first, after = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
        owner = run_of[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bodies[owner]), pa.array((first - begin[owner]).astype(np.int32)),
             pa.array((after - 1 + window - begin[owner]).astype(np.int32))], ["body", "first", "after"])
    return run


def find_repeated_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc`` and ``spans`` (arrays of start and stop, in words) of the texts with passages
    of ``window`` or more words that also start elsewhere, in another text or the same.
    ``docs`` has ``doc``, a number for each row, and ``text``."""
    spark = docs.sparkSession
    runs = _runs(docs, window)
    shared = keep(spark, runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                  .select("anchor"), "anchors")
    runs = keep(spark, runs.join(shared, "anchor"), "runs")
    wanted = (runs.groupBy("anchor", "body").agg(F.count("*").alias("n"),
                                                 F.min(F.struct("doc", "start", "size")).alias("at"))
              .groupBy("at.doc").agg(F.collect_list(F.struct(
                  "anchor", "body", "n", "at.start", "at.size")).alias("runs")))
    texts = keep(spark, docs.dropDuplicates(["doc"]).join(keep(spark, wanted, "wanted"), "doc")
                 .select("text", "runs").mapInArrow(
                     _words, "anchor long, body long, n long, words binary"), "passages")
    total = runs.agg(F.sum("size")).first()[0] or 0
    repeated = keep(spark, texts.repartition(int(total // SHARD_WORDS) + 1, "anchor").mapInArrow(
        _search(window), "body long, first int, after int"), "repeated")
    spans = runs.join(repeated, "body").groupBy("doc").agg(F.array_sort(F.collect_set(F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("after")).alias("stop")))).alias("spans"))
    return keep(spark, spans, "spans")


def remove_repeated_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages that occur more than once.

    One row per row of ``docs``: doc_id, ``text`` (the words left, with single blanks
    between them), n_words and n_removed. Words are separated by white space and compared
    as they are. Null and empty texts have no words. Repeated rows count as repeated text.
    """
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    body = body.withColumn("doc", F.xxhash64("doc_id", "text"))
    joined = body.join(find_repeated_text(body.select("doc", "text"), window), "doc", "left")
    return _without(joined.select("doc_id", "text", "spans"))


def _without(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rest, n_words, removed = [], [], []
                for text, spans in zip(raw_texts(part, "text"), part.column("spans").to_pylist()):
                    words, kept, at = text.split(), [], 0
                    for span in spans or ():
                        kept += words[at:span["start"]]
                        at = max(at, span["stop"])
                    kept += words[at:]
                    rest.append(b" ".join(kept).decode())
                    n_words.append(len(words))
                    removed.append(len(words) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(rest, pa.string()), pa.array(n_words, pa.int64()),
                     pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return docs.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For all documents, how many words are repeated text, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
