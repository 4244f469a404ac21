"""Language-model scores from a subword lattice.

A word can be cut into vocabulary pieces in many ways. A unigram model gives each piece a
probability; the probability of a word is the sum over all its segmentations, and that of a
text the product over its words and its end. Sums run forward through the lattice in log
space. The vocabulary is an existing one; its ranks give the first piece scores, which are
then fitted to the word counts of the corpus by expectation maximisation.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import LETTERS, keep, map_texts, raw_texts, slices

HEAD_WORDS = 120_000     # most frequent words whose counts every task holds
ROUNDS = 2               # of fitting the piece scores
LONG = 256               # letters of a word that runs through its lattice alone
STRETCH = 1 << 14        # letters of such a word whose pieces are held at once
HELD_WORDS = 400_000     # words that a task remembers at most,
HELD_BYTES = 1 << 28     # and bytes of text that they may come from
START = "▁"         # stands before each word, as in the vocabulary
END = b""                # the end of a text; no word is empty


def read_pieces(tokenizer_dir: str) -> list[str]:
    """The pieces of ``piece_bpe_32k`` that stand for text, most frequent first."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: -model.get_score(i))]


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _log_add(a: float, b: float) -> float:
    """The log of the sum of two numbers given by their logs."""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


class Lattice:
    """Piece log probabilities; characters outside the vocabulary share one small one.

    Many words run through their lattices side by side: longest first, so that the words
    that still have a letter at some position are always the first ones. A long word, which
    may be a megabyte of encoded data, runs alone, stretch by stretch; of the whole word only
    the sums at its positions are held.
    """

    BITS = 20

    def __init__(self, pieces: list[str], scores: np.ndarray, other: float):
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], order, np.asarray(scores)[order]
        self.other, self.longest = other, max(map(len, pieces), default=1)
        self.slots = np.zeros(1 << self.BITS, bool)
        self.slots[keys >> np.uint64(64 - self.BITS)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = ((h ^ ord(c)) * 0x9E3779B97F4A7C15 + 1) % (1 << 64)
        return h

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and their places in the score list."""
        at = np.flatnonzero(self.slots[hashes >> np.uint64(64 - self.BITS)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        right = self.keys[place] == hashes[at]
        return at[right], place[right]

    def _run(self, words: list[str], edges: list | None = None):
        """Forward log sums at every position of every word, the words' order and lengths.
        ``edges`` collects the pieces met: end, begin, words, places."""
        size = np.array([len(w) for w in words])
        order = np.argsort(-size, kind="stable")
        size = size[order]
        letters = _letters("".join(words))
        first = (np.cumsum([0] + [len(w) for w in words])[:-1])[order]
        sums, hashes = [np.zeros(len(words))], {}
        for end in range(1, int(size[0]) + 1):
            n = int(np.searchsorted(-size, -end, "right"))
            letter = letters[first[:n] + end - 1]
            total = np.full(n, -np.inf)
            hashes[end - 1] = np.zeros(n, np.uint64)
            hashes.pop(end - 1 - self.longest, None)
            for begin, h in reversed(list(hashes.items())):
                h = hashes[begin] = (h[:n] ^ letter) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
                at, place = self._find(h)
                if begin == end - 1:
                    total = sums[begin][:n] + self.other
                    total[at] = -np.inf
                total[at] = np.logaddexp(total[at], sums[begin][at] + self.scores[place])
                if edges is not None:
                    edges.append((end, begin, at, place))
            sums.append(total)
        return sums, order, size

    def _stretch(self, letters: np.ndarray, begin: int) -> tuple[list, list, list]:
        """The pieces that begin in the stretch at ``begin``, by their first letter: how many
        begin at each, their ends and their places. -1 is a letter outside the vocabulary."""
        size = min(STRETCH, len(letters) - begin)
        hashes, found = np.zeros(size, np.uint64), []
        for n in range(1, self.longest + 1):
            part = letters[begin + n - 1:begin + n - 1 + size]
            hashes = (hashes[:len(part)] ^ part) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
            at, place = self._find(hashes)
            found.append((at, at + begin + n, place))
            if n == 1:
                other = np.setdiff1d(np.arange(size), at)
                found.append((other, other + begin + 1, np.full(len(other), -1)))
        first, end, place = map(np.concatenate, zip(*found))
        order = np.argsort(first, kind="stable")
        return np.bincount(first, minlength=size).tolist(), end[order].tolist(), place[order].tolist()

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """The log sums at every position of one word."""
        scores, sums = [*self.scores.tolist(), self.other], np.full(len(letters) + 1, -np.inf)
        sums[0] = 0
        for begin in range(0, len(letters), STRETCH):
            counts, ends, places = self._stretch(letters, begin)
            near = sums[begin:begin + STRETCH + self.longest].tolist()
            i = 0
            for at, count in enumerate(counts):
                here = near[at]
                for end, place in zip(ends[i:i + count], places[i:i + count]):
                    near[end - begin] = _log_add(near[end - begin], here + scores[place])
                i += count
            sums[begin:begin + len(near)] = near
        return sums

    def _uses_in(self, letters: np.ndarray) -> np.ndarray:
        """``expected_uses`` of one word, the places in the order of the score list."""
        scores, sums = [*self.scores.tolist(), self.other], self._forward(letters)
        whole, out = sums[-1], np.zeros(len(scores))
        back = np.full(len(sums), -np.inf)
        back[-1] = 0
        for begin in reversed(range(0, len(letters), STRETCH)):
            counts, ends, places = self._stretch(letters, begin)
            near = back[begin:begin + STRETCH + self.longest].tolist()
            i = len(ends)
            for at in reversed(range(len(counts))):
                i, last = i - counts[at], i
                total = -math.inf
                for end, place in zip(ends[i:last], places[i:last]):
                    total = _log_add(total, near[end - begin] + scores[place])
                near[at] = total
            back[begin:begin + len(near)] = near
            first, places = begin + np.repeat(np.arange(len(counts)), counts), np.array(places)
            uses = np.exp(sums[first] + np.append(self.scores, self.other)[places] + back[ends] - whole)
            out += np.bincount(places % len(out), uses, len(out))
        return out

    def log_probability(self, words: list[str]) -> np.ndarray:
        """For each word, the log of the summed probability of all its segmentations."""
        out = np.zeros(len(words))
        short = np.array([i for i, w in enumerate(words) if len(w) <= LONG], np.int64)
        for i, word in enumerate(words):
            if len(word) > LONG:
                out[i] = self._forward(_letters(word))[-1]
        if len(short):
            sums, order, size = self._run([words[i] for i in short])
            order = short[order]
            for length in np.unique(size):
                a, b = np.searchsorted(-size, [-length, -length + 1])
                out[order[a:b]] = sums[length][a:b]
        return out

    def expected_uses(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over all segmentations of the words;
        last, the number of characters outside the vocabulary."""
        out = np.zeros(len(self.keys) + 1)
        for word, n in zip(words, times):
            if len(word) > LONG:
                uses = self._uses_in(_letters(word)) * n
                out[self.ids] += uses[:-1]
                out[-1] += uses[-1]
        short = [i for i, w in enumerate(words) if len(w) <= LONG]
        if not short:
            return out
        words, times = [words[i] for i in short], times[short]
        edges: list[tuple] = []
        sums, order, size = self._run(words, edges)
        times = times[order]
        back = [np.where(size[:len(s)] == i, 0.0, -np.inf) for i, s in enumerate(sums)]
        whole = np.array([sums[n][i] for i, n in enumerate(size)])
        for end, begin, at, place in reversed(edges):
            path = back[end][at] + self.scores[place]
            uses = times[at] * np.exp(sums[begin][at] + path - whole[at])
            out[:-1] += np.bincount(self.ids[place], uses, len(self.keys))
            if begin == end - 1:
                left = np.ones(len(sums[end]), bool)
                left[at] = False
                lone = np.flatnonzero(left)
                path_lone = back[end][lone] + self.other
                out[-1] += (times[lone] * np.exp(sums[begin][lone] + path_lone - whole[lone])).sum()
                back[begin][lone] = np.logaddexp(back[begin][lone], path_lone)
            back[begin][at] = np.logaddexp(back[begin][at], path)
        return out


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs, and each text ends, over all of ``docs``: word, n."""
    def run(batches):
        counts: dict[bytes, int] = {}
        read = 0

        def table():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                               pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text in raw_texts(part, "text"):
                    for word in words_of(text):
                        counts[word] = counts.get(word, 0) + 1
                    counts[END] = counts.get(END, 0) + 1
                    read += len(text)
                if len(counts) > HELD_WORDS or read > HELD_BYTES:
                    yield table()
                    counts, read = {}, 0
        yield table()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, pieces: list[str], ends: int, rounds: int = ROUNDS
               ) -> tuple[Lattice, float]:
    """Piece scores fitted to word counts, and the log probability of a text's end."""
    spark = counts.sparkSession
    weights = 1 / (np.arange(len(pieces)) + 10.0)
    lattice = Lattice(pieces, np.log(weights / weights.sum()), math.log(1e-7))
    total = 1.0
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(lattice)

        def run(batches, sent=sent):
            uses = np.zeros(len(pieces) + 1)
            for batch in batches:
                rows = [(w, n) for w, n in zip(*(c.to_pylist() for c in batch.columns)) if w]
                for i in range(0, len(rows), 20_000):
                    words, times = zip(*rows[i:i + 20_000])
                    uses += sent.value.expected_uses([START + w.decode() for w in words],
                                                     np.array(times, float))
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()),
                                              pa.array(uses[used], pa.float64())], ["piece", "n"])

        uses = np.zeros(len(pieces) + 1)
        for piece, n in (counts.mapInArrow(run, "piece long, n double").groupBy("piece")
                         .agg(F.sum("n")).collect()):
            uses[piece] = n
        uses += 0.01
        total = uses.sum() + ends + 1
        # What lies outside the vocabulary shares its part among a hundred thousand characters.
        lattice = Lattice(pieces, np.log(uses[:-1] / total), math.log(uses[-1] / total / 100_000))
    return lattice, math.log((ends + 1) / total)


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The most frequent words with their counts, no more than ``most``.

    Counts are grouped in steps of about a twentieth, of which there are few however large the
    table is; the lowest step that still fits bounds the words that reach the driver.
    """
    step = F.floor(F.log2("n") * 16)
    held, bound = 0, None
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += r["count"]
        if held > most:
            break
        bound = r.step
    return {} if bound is None else {bytes(r.word): r.n for r in counts.where(step >= bound).collect()}


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _scorer(known: dict[bytes, int], lattice: Lattice, end: float) -> Callable:
    """Per text: tokens, known ones among the frequent words, their summed log10 counts,
    the model's log10 probability, and the remaining words with their numbers."""
    logs = {w: math.log10(n + 1) for w, n in known.items()}
    at_end = [logs.pop(END)] if END in logs else []
    scores: dict[bytes, float] = {}
    read = [0]  # bytes since the scores were last forgotten

    def work(texts: list[bytes]) -> list[list]:
        split = [words_of(t) for t in texts]
        read[0] += sum(map(len, texts))
        if len(scores) > HELD_WORDS or read[0] > HELD_BYTES:
            scores.clear()
            read[0] = 0
        new = list({w for words in split for w in words} - scores.keys())
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            scores.update(zip(part, lattice.log_probability([START + w.decode() for w in part]).tolist()))
        out: list[list] = [[], [], [], [], []]
        for words in split:
            found = [logs[w] for w in words if w in logs] + at_end
            rare = Counter([w for w in words if w not in logs])
            model = math.fsum(map(scores.__getitem__, words))
            for column, value in zip(out, (
                    len(words) + 1, len(found), math.fsum(found), (model + end) / math.log(10),
                    [{"word": w, "times": n} for w, n in rare.items()])):
                column.append(value)
        return out

    return work


def score_texts(docs: DataFrame, tokenizer_dir: str | None = None, head_words: int = HEAD_WORDS
                ) -> DataFrame:
    """The log10 probability of every text under the lattice model (``score``) and under a
    word unigram model with one added to each count (``base_score``).

    Both learn from the documents that ``held_out`` leaves. One row per row of ``docs``:
    doc_id, n_tokens (words and the end), n_known (those seen in learning), train_tokens,
    base_score, score. Null and empty texts consist of their end alone. Documents without an
    id are learned from. The counts of the ``head_words`` most frequent words are sent to
    all tasks; those of all other words are joined.
    """
    spark = docs.sparkSession
    counts = keep(spark, count_words(docs.where(~held_out(F.col("doc_id")))), "words")
    total, distinct, ends = counts.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(F.length("word") == 0, F.col("n")))).first()
    lattice, end = fit_pieces(counts, read_pieces(tokenizer_dir or os.environ["TOKENIZER_DIR"]),
                              ends or 0)
    head = frequent_words(counts, head_words)
    if ends:
        head[END] = ends
    sent = spark.sparkContext.broadcast((head, lattice, end))
    scored = keep(spark, map_texts(
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
        "n_tokens long, n_head long, logs double, score double, "
        "rare array<struct<word:binary,times:long>>",
        lambda: _scorer(*sent.value), drop=("text",)), "scores")
    rest = counts if distinct > head_words else counts.limit(0)
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(rest, "word")
            .groupBy("row").agg(F.sum("times").alias("n_rare"),
                                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(
        (total or 0) + (distinct or 0) + 1)
    known = F.col("n_head") + F.coalesce("n_rare", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        known.cast("long").alias("n_known"), F.lit(total or 0).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
