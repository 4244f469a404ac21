"""Document quality by nearest-neighbour voting in a latent-semantic space.

Texts become hashed TF-IDF vectors over their words, word endings and word shapes, which
a truncated singular value decomposition of labelled texts maps to a few dimensions. A
bounded set of labelled vectors is sent to all tasks; every document is compared with all
of them by exact cosine, block by block, and the most similar ones vote with their
similarity as weight.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import map_texts, summed_vector

FEATURES, DIMENSIONS = 4096, 48
TRAIN_ROWS = 6000       # labelled documents the space and the votes are fitted on, at most
NEIGHBOURS = 25
REJECT_BELOW = 0.3


class Features(dict):
    """Word to the vector cells it counts in: itself, its ending, and its shape."""

    LIMIT = 400_000
    SHAPES = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"),
              (re.compile(rb"[0-9]+"), b"0"))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        shape = word
        for pattern, sign in self.SHAPES:
            shape = pattern.sub(sign, shape)
        cells = [xxhash.xxh3_64_intdigest(x) % FEATURES
                 for x in (word, b"\1" + word[-3:], b"\2" + shape)]
        value = self[word] = np.array(cells, np.uint16).tobytes()
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Counts of the cells of one text."""
        cells = np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.uint16)
        return np.bincount(cells, minlength=FEATURES)


def _present() -> callable:
    features = Features()

    def work(texts: list[bytes]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(np.flatnonzero(features.of(t)).tolist()
                                               for t in texts), np.int64)
    return work


def _packed() -> callable:
    """A text's counts as its filled cells and their values."""
    features = Features()

    def pack(text: bytes) -> bytes:
        counts = features.of(text)
        cells = np.flatnonzero(counts)
        return np.concatenate([cells, counts[cells]]).astype(np.uint32).tobytes()

    return lambda texts: [[pack(t) for t in texts]]


def _unpacked(packed: bytes) -> np.ndarray:
    cells, values = np.frombuffer(packed, np.uint32).reshape(2, -1)
    out = np.zeros(FEATURES, np.float32)
    out[cells] = values
    return out


def vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length, one row per text; zero for a text without words."""
    x = np.stack(counts).astype(np.float32)
    x = np.log1p(x) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Neighbours:
    """Labelled vectors in the latent space, and the vote over them."""

    def __init__(self, counts: list[np.ndarray], labels: list[int], idf: np.ndarray, stands_for: dict[int, float]):
        """``stands_for`` has, by label, how many labelled documents each example stands for."""
        self.idf, self.labels = idf, np.array(labels, np.float32)
        self.voices = np.array([stands_for[q] for q in labels], np.float32)
        self.prior = float(np.average(self.labels, weights=self.voices)) if len(labels) else 1.0
        self.space = self.points = None
        if len(labels):
            gram, rows = np.zeros((FEATURES, FEATURES), np.float32), []
            for i in range(0, len(counts), 500):
                rows.append(vectors(counts[i:i + 500], idf))
                gram += rows[-1].T @ rows[-1]
            self.space = _leading(gram, min(DIMENSIONS, len(counts)))
            self.points = self._unit(np.concatenate([r @ self.space for r in rows])).T.copy()

    @staticmethod
    def _unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes], features: Features) -> np.ndarray:
        if self.points is None:
            return np.full(len(texts), self.prior)
        out = np.empty(len(texts))
        for i in range(0, len(texts), 256):
            x = self._unit(vectors([features.of(t) for t in texts[i:i + 256]], self.idf) @ self.space)
            near = x @ self.points
            k = min(NEIGHBOURS, near.shape[1])
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 4 * self.voices[top]
            total = weight.sum(axis=1)
            votes = (weight * self.labels[top]).sum(axis=1)
            out[i:i + 256] = np.where(total > 1e-9, votes / np.maximum(total, 1e-9), self.prior)
        return np.clip(out, 0, 1)


def _leading(gram: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` right singular vectors, by subspace iteration."""
    x = np.random.default_rng(0).normal(size=(len(gram), k + 8)).astype(np.float32)
    for _ in range(12):
        x = np.linalg.qr(gram @ x)[0]
    values, turn = np.linalg.eigh(x.T @ gram @ x)
    return np.ascontiguousarray((x @ turn)[:, np.argsort(-values)[:k]])


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Neighbours:
    """Learn from up to ``train_rows`` labelled documents that are not held out, picked by
    a hash of their id and cut evenly between the labels; the votes of a label weigh as much
    as all its documents, so that a score means the same however many are cut. Word
    statistics cover all texts.
    Rows without an id, a label or a text are no examples; without examples every document
    scores 1."""
    known = (labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    stands_for = {r.quality: max(1.0, r.n / (train_rows // 2))
                  for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    good, bad = (known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(train_rows // 2)
                 for q in (1, 0))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(good.unionByName(bad)), "doc_id").select("text", "quality"))
    examples = sorted((r.counts, r.quality) for r in map_texts(
        rows, "counts binary", _packed, drop=("text",)).collect())
    seen = summed_vector(docs, FEATURES, _present)
    idf = np.log((1 + seen.max(initial=0)) / (1.0 + seen)).astype(np.float32) + 0.1
    return Neighbours([_unpacked(c) for c, _ in examples], [q for _, q in examples], idf, stands_for)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; higher means that good labels are likelier.

    The whole text is scored and nothing but the text. An existing column ``score`` is
    replaced. Null, empty and wordless texts get the share of good labels. Repeated rows
    get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def start():
        features = Features()
        return lambda texts: [model.value.score(texts, features)]

    return map_texts(docs, "score double", start)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = REJECT_BELOW) -> DataFrame:
    """The documents that score ``least`` or more, with their columns unchanged."""
    body = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    return score_quality(body, labels).where(F.col("score") >= least).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
