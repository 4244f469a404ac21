"""Benchmark decontamination with suffix arrays over shards of the corpus.

Each shard is a slice of whole documents. Its suffix array lists the word positions where
a benchmark suffix can begin (where the next few words occur together in the benchmark),
ordered by the words that follow. Every benchmark suffix is then found by binary search,
which gives the places of all its verbatim occurrences; overlapping places add up to the
longest matches. Documents never leave their partition, so common passages cause no skew.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import PLAIN_WORDS, map_texts

WINDOW = 13
BLOCK_BYTES = 16 << 20
FOUND = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


class Suffixes:
    """The suffixes of some benchmark items, cut to ``window`` words, ready for search."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        ids: dict[bytes, bytes] = {}
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            words = text.translate(PLAIN_WORDS).split()
            code = b"".join(ids.setdefault(w, (len(ids) + 1).to_bytes(4, "big")) for w in words)
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                owners.setdefault(code[4 * i:4 * (i + n)], set()).add(item)
        keys = sorted(owners)
        self.ids = ids
        self.owners = [sorted(owners[k]) for k in keys]
        self.lengths = np.array([len(k) // 4 for k in keys], np.int64)
        self.low = np.array(keys, f"S{4 * window}")
        self.high = np.array([k.ljust(4 * window, b"\xff") if len(k) < 4 * window else k
                              for k in keys], f"S{4 * window}")
        self.lead = int(min(3, self.lengths.min(initial=3)))
        self.starts = np.unique(self._lead_codes(
            np.frombuffer(b"".join(k[:4 * self.lead] for k in keys), ">u4")
            .reshape(-1, self.lead).T.astype(np.int64)))

    def _lead_codes(self, columns) -> np.ndarray:
        code = columns[0].copy()
        for c in columns[1:]:
            code = code * (len(self.ids) + 1) + c
        return code

    def suffix_array(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``text`` (0: a word no item has) where a suffix can begin, in the
        order of the following words, and those words as sortable keys."""
        n = len(text) - self.lead + 1
        at = np.flatnonzero(np.logical_and.reduce([text[j:n + j] > 0 for j in range(self.lead)]))
        code = self._lead_codes([text[at + j].astype(np.int64) for j in range(self.lead)])
        near = np.minimum(np.searchsorted(self.starts, code), len(self.starts) - 1)
        at = at[self.starts[near] == code]
        padded = np.concatenate([text, np.zeros(self.window, text.dtype)]).astype(">u4")
        keys = padded[at[:, None] + np.arange(self.window)].reshape(-1)
        keys = keys.view(f"S{4 * self.window}") if len(at) else np.zeros(0, self.low.dtype)
        order = np.argsort(keys, kind="stable")
        return at[order], keys[order]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in ``text``: its position and the number of the suffix."""
        if not len(self.low) or len(text) < self.lead:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, keys = self.suffix_array(text)
        first = np.searchsorted(keys, self.low, "left")
        count = np.maximum(np.searchsorted(keys, self.high, "right") - first, 0)
        which = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return at[first[which] + step], which


def _matcher(suffixes: Suffixes):
    get, none = suffixes.ids.get, b"\0\0\0\0"

    def work(texts: list[bytes]) -> list[list]:
        docs = [t.translate(PLAIN_WORDS).split() for t in texts]
        n_words = [len(d) for d in docs]
        # A word of no item ends every document, so no match runs over its end.
        text = np.frombuffer(b"".join(b"".join(map(get, d, repeat(none))) + none for d in docs),
                             ">u4").astype(np.uint32)
        begins = np.cumsum([0] + [n + 1 for n in n_words])[:-1]
        at, which = suffixes.search(text)
        spans: list[list] = [[] for _ in docs]
        items: list[set] = [set() for _ in docs]
        if len(at):
            edge = np.zeros(len(text) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + suffixes.lengths[which], -1)
            hit = np.concatenate([[0], (np.cumsum(edge) > 0).astype(np.int8)])
            change = np.diff(hit)
            start, stop = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
            doc = np.searchsorted(begins, start, "right") - 1
            for d, a, b in zip(doc.tolist(), (start - begins[doc]).tolist(),
                               (stop - begins[doc]).tolist()):
                spans[d].append({"start": a, "stop": b})
            doc = np.searchsorted(begins, at, "right") - 1
            for pair in np.unique(doc * len(suffixes.owners) + which).tolist():
                items[pair // len(suffixes.owners)].update(
                    suffixes.owners[pair % len(suffixes.owners)])
        return [n_words, spans, [sorted(i) for i in items]]

    return work


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   text: str = "text", item_id: str = "item_id", item_text: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages each text holds.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters. Added
    columns: ``n_words``; ``spans``, the longest runs of words covered by verbatim
    occurrences of ``window`` consecutive words of an item (of the whole item, if it is
    shorter), stop exclusive; ``items``, the ids of those items. Columns of ``docs`` with
    these names are replaced.

    A null or empty text has no words and no match; items without an id or without words
    take no part; an empty benchmark matches nothing. The benchmark is sent out in blocks
    of about ``block_bytes``, each searched in turn, so its size is not limited.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"),
                              F.col(item_text).cast("binary").alias("body"))
             .where("item is not null and body is not null"))
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == b).collect()
        sent = spark.sparkContext.broadcast([(r.item, bytes(r.body)) for r in rows])
        if found is None:
            found = map_texts(docs, FOUND, lambda s=sent: _matcher(Suffixes(s.value, window)), text)
            continue
        found = map_texts(
            found.withColumnsRenamed({"spans": "spans_before", "items": "items_before"}), FOUND,
            lambda s=sent: _matcher(Suffixes(s.value, window)), text)
        found = found.withColumns({
            "spans": F.concat("spans_before", "spans"),
            "items": F.array_distinct(F.concat("items_before", "items"))}
        ).drop("spans_before", "items_before")
    return found if blocks == 1 else found.withColumn("spans", _joined(F.col("spans")))


def _joined(spans):
    """Overlapping or touching spans made one."""
    return F.aggregate(
        F.array_sort(spans), F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)"),
        lambda out, s: F.when(
            (F.size(out) > 0) & (F.try_element_at(out, F.lit(-1))["stop"] >= s["start"]),
            F.concat(F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(out, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(out, F.lit(-1))["stop"], s["stop"]).alias("stop")))))
        .otherwise(F.concat(out, F.array(s))))


def n_hit():
    """Words of a document covered by benchmark passages."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def contaminated():
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which benchmark passages make up a twentieth or
    more; same columns, other rows unchanged."""
    body = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    return find_benchmark(body, benchmark).where(~contaminated()).select("doc.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, of which items, and
    whether that counts as contamination."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
