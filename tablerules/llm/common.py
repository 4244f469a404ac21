"""Shared pieces of the text jobs: passing documents through Python in bounded slices,
word splitting, hashed count vectors, and tables kept in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerules.session import run_dir

SLICE_BYTES = 2 << 20

# Lower-cases A-Z, keeps digits, a-z and every byte of a non-ASCII letter, and turns all
# other bytes into blanks.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # lower-cases A-Z


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the written table: later
    steps read it instead of repeating the work, also after executors are lost."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of whole rows with about ``limit`` bytes of text each; a longer
    text forms a slice of its own."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def raw_texts(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """The texts as UTF-8; null reads as empty."""
    return [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]


def map_texts(df: DataFrame, added: str, start: Callable[[], Callable], text: str = "text",
              drop: tuple[str, ...] = (), limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string), computed from ``text`` in Python.

    ``start()`` runs once per task and returns a function from the list of UTF-8 texts
    of a slice to a list of Arrow arrays or Python lists, one per added column. Columns
    of ``df`` with a name in ``added`` are replaced; those in ``drop`` are left out.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType(kept + list(new))
    names = [f.name for f in kept]
    from pyspark.sql.pandas.types import to_arrow_schema
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text, limit):
                made = [x if isinstance(x, pa.Array) and x.type == t else pa.array(x, t)
                        for x, t in zip(work(raw_texts(part, text)), types)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made,
                                                 names + [f.name for f in new])

    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """Word to its 64-bit hash as eight bytes, remembered up to a bounded number of words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` word hashes; of the whole text if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1].copy()
    for j in range(1, n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += words[j: len(words) - n + 1 + j]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def summed_vector(df: DataFrame, size: int, start: Callable[[], Callable], text: str = "text"
                  ) -> np.ndarray:
    """The sum over all texts of count vectors with ``size`` cells.

    ``start()`` returns a function from a slice's texts to the cells they count in. Each
    task adds up its own vector and sends it in chunks, which are added chunk by chunk, so
    no task holds more than one vector and the driver gets a single one.
    """
    chunk = min(size, 1 << 14)

    def count(batches):
        work, total = start(), np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(work(raw_texts(part, text)), minlength=size)
        full = [i for i in range(0, size, chunk) if total[i:i + chunk].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int64()),
             pa.array([total[i:i + chunk].tobytes() for i in full], pa.binary())], ["at", "n"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                v = np.frombuffer(n, np.int64)
                sums[at] = sums[at] + v if at in sums else v
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()),
             pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["at", "n"])

    out = np.zeros(size, np.int64)
    rows = (df.select(text).mapInArrow(count, "at long, n binary")
            .repartition(F.col("at")).mapInArrow(add, "at long, n binary"))
    for at, n in rows.collect():
        v = np.frombuffer(n, np.int64)
        out[at:at + len(v)] = v
    return out


class Latest:
    """A table that is written anew in each round. The version before is deleted once the
    next one is complete, as nothing reads it any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        path, old = run_dir(self.spark, self.name), self.path
        df.write.parquet(path)
        self.path = path
        if old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(path)


def lowest(rows: DataFrame, name: str, count: int) -> list[Row]:
    """The ``count`` first rows by ``name``, a column of evenly spread lowercase hexadecimal
    hashes; equal ones by the other columns. Only rows below a bound that about as many
    rows pass are sorted, so what reaches the driver does not grow with the table."""
    total = rows.count()
    share = (2 * count + 20) / max(total, 1)
    while True:
        bound = f"{int(share * 16**12):012x}" if share < 1 else "g"  # comes after all digits
        found = (rows.where(F.col(name) < bound)
                 .orderBy(name, *[c for c in rows.columns if c != name]).limit(count).collect())
        if len(found) >= count or share >= 1:
            return found
        share *= 4
