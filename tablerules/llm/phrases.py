"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted in two passes. In the first, texts are gathered in blocks of one
language, and each block sends the fingerprints of its phrases, with their counts, to hash
partitions. A partition merges them in a Misra-Gries summary: whenever it outgrows its
capacity, the same amount is taken from all counts and what falls to zero goes. As the
capacity exceeds the partition's occurrences divided by the threshold, every phrase that
reaches the threshold is still there at the end. Each block is told which of its own
fingerprints are, and the second pass counts exactly those phrases, by their words.

Partitions grow in number with the input, and blocks are of bounded size, so no task holds
more than its share, however frequent a phrase is.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerules.llm.common import keep, mix, raw_texts, slices

LONGEST, LEAST = 3, 10   # words of a phrase, and its occurrences
COVERED = 50             # percent of a phrase's uses inside a longer one, which make it a part
TOP = 2000
NO_LANGUAGE = "und"
BLOCK_BYTES = 4 << 20
ROW_BYTES = 32 << 10     # text of a block in one row; long rows fill executors outside their heap
BATCH_BYTES = 4 << 20    # rows that Spark hands to Python at once
TASK_BLOCKS = 4          # blocks in which one task counts phrases
PARTITION = 4_000_000    # occurrences that a hash partition merges
STEP = 1_000_000         # fingerprints that it takes in at once

# Lower-cases A-Z, makes a full stop of every mark that ends a piece, and a blank of a tab.
MARKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in MARKS else 32 if b == 9 else b
               for b in range(256))


@contextmanager
def _small_batches(spark: SparkSession):
    """Meanwhile Spark hands rows to Python in batches of about ``BATCH_BYTES``: executors
    hold a batch outside their heap, and 10,000 long texts take hundreds of megabytes."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _cut(text: bytes, size: int, mark: bytes = b".") -> list[bytes]:
    """``text`` in parts of about ``size`` bytes that end at a ``mark``, by default where a piece ends."""
    parts, start = [], 0
    while len(text) - start > size:
        end = text.find(mark, start + size)
        if end < 0:
            break
        parts.append(text[start:end])
        start = end + 1
    return [*parts, text[start:]]


def _blocks(block_bytes: int, row_bytes: int):
    """Texts of one language together, with a full stop between them. A block has several
    rows, none of which breaks a piece, so that neither side holds much text at once."""
    def run(batches):
        waiting: dict[str, list[bytes]] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)
        open_blocks: dict[str, tuple[int, int]] = {}   # number, and bytes so far
        numbers = count(TaskContext.get().partitionId() << 33)

        def row(lang: str) -> pa.RecordBatch:
            text = b".".join(waiting.pop(lang))
            del size[lang]
            block, filled = open_blocks.pop(lang, None) or (next(numbers), 0)
            if filled + len(text) < block_bytes:
                open_blocks[lang] = block, filled + len(text)
            words = len(text.replace(b".", b" ").split())
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([lang]), pa.array([words]), pa.array([text], pa.binary())],
                ["block", "lang", "n", "text"])

        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), raw_texts(part, "text")):
                    for piece in _cut(text.translate(PIECES), row_bytes):
                        waiting[lang].append(piece)
                        size[lang] += len(piece) + 1
                        if size[lang] >= row_bytes:
                            yield row(lang)
                        elif sum(size.values()) >= 4 * block_bytes:
                            yield row(max(size, key=size.get))
        for lang in list(waiting):
            yield row(lang)
    return run


class Words:
    """The words of a block in their order. ``ids`` numbers them, with 0 where a piece ends."""

    def __init__(self, block: pa.Table):
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        number[b"."] = 0
        ids = []
        for text in block.column("text"):
            for part in _cut(text.as_py(), ROW_BYTES, b" "):
                words = part.replace(b".", b" . ").split()
                ids.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            ids.append(np.zeros(1, np.int32))
        self.lang = block.column("lang")[0].as_py()
        self.ids, self.words = np.concatenate(ids), list(number)

    def runs(self, longest: int = LONGEST):
        """For each length from 1 to ``longest``: where the runs of so many words of a piece
        start, and a hash of the language and the words of each."""
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        at = np.flatnonzero(self.ids)
        hashes = np.full(len(at), xxhash.xxh3_64_intdigest(self.lang), np.uint64)
        for n in range(1, longest + 1):
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + own[self.ids[at + (n - 1)]])
            yield n, at, hashes
            more = self.ids[at + n] != 0
            at, hashes = at[more], hashes[more]

    def count(self, n: int, at: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The distinct runs of ``n`` words among those that start at ``at``, and how often each does."""
        code = self.ids[at].astype(np.int64)
        for i in range(1, n):
            if i > 1:
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(self.words) + self.ids[at + i]
        _, first, times = np.unique(code, return_index=True, return_counts=True)
        columns = [[self.words[w] for w in self.ids[at[first] + i].tolist()] for i in range(n)]
        return list(map(b" ".join, zip(*columns))), times


def _place(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """The hash partition in the upper half, and the fingerprint there in the lower."""
    low = np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) % np.uint64(partitions)) << np.uint64(32) | hashes & low


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is in order."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` as one binary value for each row; ``ends`` says where those of a row end."""
    return pa.array([values[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows behind each other, and where those of each row end."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32), np.cumsum([len(r) // 4 for r in rows], dtype=np.int64)


def _fingerprints(partitions: int):
    """A block's distinct fingerprints and their counts, packed by hash partition."""
    def run(block: pa.Table) -> pa.Table:
        found = np.concatenate([_place(hashes, partitions) for _, _, hashes in Words(block).runs()])
        found.sort()
        first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        times = np.diff(first, append=len(found)).astype(np.uint32)
        found = found[first]
        part = (found >> np.uint64(32)).astype(np.int64)
        ends = np.flatnonzero(np.diff(part, append=-1)) + 1
        return pa.table({"part": part[ends - 1], "block": pa.repeat(block.column("block")[0], len(ends)),
                         "marks": _packed(found.astype(np.uint32), ends), "times": _packed(times, ends)})
    return run


class Summary:
    """A Misra-Gries summary. ``lost`` is the most that any count may be short."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.marks, self.times = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, marks: np.ndarray, times: np.ndarray) -> None:
        marks, times = np.concatenate([self.marks, marks]), np.concatenate([self.times, times])
        order = np.argsort(marks)
        marks, times = marks[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])) if len(marks) else []
        self.marks, self.times = marks[first], np.add.reduceat(times, first) if len(marks) else times
        if len(self.marks) > self.capacity:
            cut = np.partition(self.times, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(cut)
            left = self.times > cut
            self.marks, self.times = self.marks[left], self.times[left] - cut

    def frequent(self, least: int) -> np.ndarray:
        """All that may occur ``least`` times, in order."""
        return self.marks[self.times + self.lost >= least]


def _frequent(least: int):
    """For each block, its fingerprints that a hash partition finds frequent."""
    def run(group: pa.Table) -> pa.Table:
        (marks, ends), (times, _) = _unpacked(group.column("marks")), _unpacked(group.column("times"))
        summary = Summary(int(times.sum(dtype=np.int64)) // least + 1)
        steps = [slice(i, i + STEP) for i in range(0, len(marks), STEP)]
        for s in steps:
            summary.merge(marks[s], times[s].astype(np.int64))
        known = summary.frequent(least)
        kept = np.concatenate([_among(marks[s], known) for s in steps])
        return pa.table({"part": group.column("part"), "block": group.column("block"),
                         "marks": _packed(marks[kept], np.cumsum(kept)[ends - 1])})
    return run


def _counted(partitions: int):
    """The phrases of a block that are known as frequent, with their exact counts."""
    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        marks, ends = _unpacked(known.column("marks"))
        part = np.repeat(known.column("part").to_numpy().astype(np.uint64), np.diff(ends, prepend=0))
        wanted = np.sort(part << np.uint64(32) | marks)
        words, tables = Words(block), []
        for n, at, hashes in words.runs():
            phrases, times = words.count(n, at[_among(_place(hashes, partitions), wanted)])
            tables.append(pa.table({"lang": pa.repeat(words.lang, len(times)),
                                    "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                                    "words": pa.repeat(pa.scalar(n, pa.int32()), len(times)), "a": times}))
        return pa.concat_tables(tables)
    return run


def frequent_phrases(blocks: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of 1 to ``LONGEST`` words with at least ``least`` occurrences: lang,
    phrase, words (their number) and a (its occurrences)."""
    words, number = blocks.agg(F.sum("n"), F.countDistinct("block")).first()
    partitions = max(1, ceil(LONGEST * (words or 0) / PARTITION))
    # Both passes read the blocks as they are dealt out here.
    dealt = blocks.select("block", "lang", "text").repartition(max(1, ceil(number / TASK_BLOCKS)), "block")
    sent = dealt.groupBy("block").applyInArrow(
        _fingerprints(partitions), "part long, block long, marks binary, times binary")
    known = sent.repartition(partitions, "part").groupBy("part").applyInArrow(_frequent(least), "part long, block long, marks binary")
    counted = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _counted(partitions), "lang string, phrase string, words int, a long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` collocations of each language (``lang``; null is ``und``) of ``docs``.

    A-Z is lower-cased. Pieces end at ``. , ; : ! ?`` and line ends; words are separated by
    blanks and tabs. Phrases have 2 or 3 words of one piece and occur at least ``least``
    times. A phrase is cut in two where its score, 1000000 * a * a / (l * r) rounded down,
    is lowest, at equal scores at the first such place. Phrases that stand mostly inside a
    longer one are left out. Null and empty texts have no words; repeated rows count each
    time. Equal scores are ranked by a, then by phrase.

    Columns: lang, rank, phrase, a (occurrences of the phrase), l and r (of its parts), n
    (of all words of the language), score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    with _small_batches(spark):
        blocks = keep(spark, texts.mapInArrow(_blocks(BLOCK_BYTES, min(ROW_BYTES, BLOCK_BYTES)),
                                              "block long, lang string, n long, text binary"), "blocks")
        phrases = keep(spark, frequent_phrases(blocks, least), "phrases")
    long = phrases.where("words > 1")

    # Both parts of a frequent phrase are frequent themselves, so their counts are known.
    words = F.split("phrase", " ")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    parts = long.where("words > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = parts.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - F.col("n") + 1),
        lambda i: F.array_join(F.slice(words, i, F.col("n")), " "))).alias("phrase"))
    covering = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
