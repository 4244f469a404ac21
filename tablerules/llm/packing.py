"""Hierarchical packing of tokenised documents into training sequences.

Windows come in tiers of power-of-two lengths. Whole windows of the longest tier are cut
from each document first; what remains goes to the smallest tier that holds it, and is
packed there. The gap at the end of a long window is filled with text waiting in shorter
tiers, cut where the window ends. Sequences are dealt to step groups of equal token
budget. All of this happens while a partition streams by: no shuffle, no pile of documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import SLICE_BYTES, raw_texts, slices

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 64 * 2048
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window long, step_group long")

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Text to token ids with the byte-level vocabulary in ``ranks``.

    Texts are cut before each single blank, where the split pattern always cuts too, and
    the ids of recent pieces are remembered. Texts with longer runs of white space are
    encoded whole.
    """

    LIMIT = 300_000
    RUNS = re.compile(r"\s (\s|$)")

    def __init__(self, ranks: dict[bytes, int]):
        end = "<|endoftext|>"
        self.tokens = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={end: len(ranks)})
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokens.encode(text, allowed_special="all"), "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if len(self.known) >= self.LIMIT:
            self.known.clear()
        ids = self.known[piece] = self._ids(" " + piece)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if text.endswith(" ") or self.RUNS.search(text):
            return np.frombuffer(self._ids(text), "<u4")
        first, *rest = text.split(" ")
        known, piece = self.known, self._piece
        return np.frombuffer(self._ids(first) + b"".join(
            [known[p] if p in known else piece(p) for p in rest]), "<u4")


def read_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    """Token bytes and ids of ``byte_bpe_50k``, from its rank file."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}


class Packer:
    """Packs documents as they come; each method returns finished pieces."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.waiting = {t: deque() for t in tiers}  # remainders: (doc, start, ids, doc_tokens)
        self.held = dict.fromkeys(tiers, 0)
        self.sequence = self.first = first_id
        self.packed = 0

    def _emit(self, parts: list[tuple], window: int) -> list[tuple]:
        out, offset = [], 0
        for doc, start, ids, total in parts:
            out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence,
                        offset, window, self.first + self.packed // self.step_tokens))
            offset += len(ids)
        self.sequence += 1
        self.packed += window
        return out

    def add(self, doc, ids: np.ndarray) -> list[tuple]:
        longest, out, total, at = self.tiers[-1], [], len(ids), 0
        while total - at >= longest:
            out += self._emit([(doc, at, ids[at:at + longest], total)], longest)
            at += longest
        if at < total:
            tier = next(t for t in self.tiers if t >= total - at)
            self.waiting[tier].append((doc, at, ids[at:], total))
            self.held[tier] += total - at
            if self.held[tier] >= 2 * tier:
                out += self._fill(tier)
        return out

    def _take(self, tier: int, room: int) -> tuple:
        """The next waiting text of a tier, cut to the room left; the rest waits on."""
        doc, start, ids, total = self.waiting[tier].popleft()
        if len(ids) > room:
            self.waiting[tier].appendleft((doc, start + room, ids[room:], total))
            ids = ids[:room]
        self.held[tier] -= len(ids)
        return doc, start, ids, total

    def _fill(self, tier: int) -> list[tuple]:
        """One full window of a tier: whole texts of the tier while they fit, then texts
        of shorter tiers, and a cut text of the tier itself for what is still open."""
        room, parts = tier, []
        while self.waiting[tier] and len(self.waiting[tier][0][2]) <= room:
            parts.append(self._take(tier, room))
            room -= len(parts[-1][2])
        for short in reversed([t for t in self.tiers if t < tier]):
            while room and self.waiting[short]:
                parts.append(self._take(short, room))
                room -= len(parts[-1][2])
        while room:
            parts.append(self._take(tier, room))
            room -= len(parts[-1][2])
        return self._emit(parts, tier)

    def finish(self) -> list[tuple]:
        """The texts still waiting: windows as long as they can be filled, then one that
        is padded."""
        rest = deque(self._take(t, t) for t in reversed(self.tiers) for _ in range(len(self.waiting[t])))
        left, out = sum(len(r[2]) for r in rest), []
        while left:
            window = next((t for t in reversed(self.tiers) if t <= left), self.tiers[-1])
            room, parts = min(window, left), []
            left -= room
            while room:
                doc, start, ids, total = rest.popleft()
                if len(ids) > room:
                    rest.appendleft((doc, start + room, ids[room:], total))
                parts.append((doc, start, ids[:room], total))
                room -= len(parts[-1][2])
            out += self._emit(parts, window)
        return out


def pack(docs: DataFrame, tokenizer_dir: str | None = None, tiers: tuple[int, ...] = TIERS,
         step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Cut all documents into pieces and pack these into sequences; one row per piece.

    A document is its token ids and a closing ``END_ID``. ``start`` counts the document's
    ids before the piece, ``offset`` those before it in its sequence; ``window`` is the
    sequence's length. Each partition fills all its windows but the last one, which is
    padded to the longest tier. ``step_group`` numbers runs of sequences with
    ``step_tokens`` tokens in all, so optimiser steps are even whatever lengths they mix.

    Null and empty texts consist of the closing id alone. Repeated rows are packed as
    often as they occur. Documents without an id are packed with a null ``doc_id``.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]))

    def run(batches):
        encoder = Encoder(ranks.value)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)

        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), raw_texts(part, "text")):
                    ids = np.append(encoder.encode(text.decode()), np.uint32(END_ID))
                    rows += packer.add(doc, ids.astype("<u4", copy=False))
                if rows:
                    yield table(rows)
        if rows := packer.finish():
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
