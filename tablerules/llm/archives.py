"""Web archives with a shared compression dictionary.

Pages become WARC records. A Zstandard dictionary is built from archived records, every
archive carries it in a leading skippable frame, and each record is a frame of its own, so
a reader can start at any record. Pages with equal payloads are stored once; the others
refer to that record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import keep, lowest, slices
from tablerules.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds an archive's dictionary
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS, SAMPLE_BYTES = 400, 16 << 10
ARCHIVE_BYTES = 256 << 20
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page, url: str | None, payload: bytes, response, date: str) -> bytes:
    """One WARC record. ``response``: the page whose record holds this payload, or None if
    this one does. Line breaks in an address are percent-encoded, as headers end there."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if response is None else http
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}",
             f"WARC-Record-ID: {_id(page)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {address}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if response is not None:
        lines += [f"WARC-Refers-To: {_id(response)}", f"WARC-Profile: {IDENTICAL}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return head + block + b"\r\n\r\n"


def _headers(stream: io.BytesIO) -> dict[str, str]:
    """The header lines after the first line, up to an empty one."""
    found: dict[str, str] = {}
    stream.readline()
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _frames(file) -> Iterator[bytes]:
    """The decompressed records of an open archive, one per frame."""
    data, words = file.read(1 << 20), None
    if len(data) >= 8 and struct.unpack("<II", data[:8])[0] == DICTIONARY_MAGIC:
        end = 8 + struct.unpack("<II", data[:8])[1]
        data += file.read(max(0, end - len(data)))
        words, data = zstd.ZstdCompressionDict(data[8:end]), data[end:]
    reader = zstd.ZstdDecompressor(dict_data=words)
    while data or (data := file.read(1 << 20)):
        frame, out = reader.decompressobj(), []
        while not frame.eof:
            out.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(1 << 20)
            if not data and not frame.eof:
                raise EOFError("the archive ends within a record")
        yield b"".join(out)


def read_archive(file) -> Iterator[tuple]:
    """The records of an open archive, in order, as rows of ``RECORDS``."""
    for record in _frames(file):
        stream = io.BytesIO(record)
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        http = _headers(block)
        payload, revisit = block.read(), head["warc-type"] == "revisit"
        yield (_page(head["warc-record-id"]), head["warc-target-uri"] or None,
               int(http["content-length"]) if revisit else len(payload),
               head["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
               head["warc-type"], _page(head.get("warc-refers-to")), None if revisit else payload)


def build_dictionary(pages: DataFrame, date: str, size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary built from the records of ``SAMPLE_RECORDS`` pages, picked by a hash of
    the page, of which ``SAMPLE_BYTES`` characters each are looked at, from a place that a
    hash decides. Empty if these are too few or too alike to learn from."""
    places = F.greatest(F.length("html") - SAMPLE_BYTES + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("url", "page_id"), places) + 1).cast("int")
    name = F.lpad(F.lower(F.hex(F.xxhash64("page_id", "url"))), 16, "0")
    rows = lowest(pages.where(F.length("html") > 0).select(
        name.alias("name"), "page_id", "url",
        F.substring("html", start, F.lit(SAMPLE_BYTES)).alias("html")), "name", SAMPLE_RECORDS)
    records = [make_record(r.page_id, r.url, r.html.encode(), None, date) for r in rows]
    try:
        return zstd.train_dictionary(min(size, sum(map(len, records)) // 8), records).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 3,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive all ``pages`` (page_id, url, html) under ``folder``, a shared location, and
    return the list of archives: path and number of records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is a response and the others are revisits of it. A null html is an
    empty payload. Pages without an id are archived too; they are never referred to while
    a page with an id has the same payload. Repeated rows give repeated records.

    A task writes archives of about ``archive_bytes`` under names of its own; only those
    of tasks that succeeded are in the list, so repeated tasks leave no doubles in it.
    """
    spark = pages.sparkSession
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    words = spark.sparkContext.broadcast(build_dictionary(pages, date))
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"),
                        F.sha1(html).alias("same"), F.length(html).alias("n"))
    stored = keep(spark, rows.where(F.col("n") >= min_revisit_bytes).groupBy("same", "n")
                  .agg(F.max("page_id").alias("response")), "payloads")
    rows = rows.join(stored, ["same", "n"], "left").select(
        "page_id", "url", "html",
        F.when(F.col("page_id") != F.col("response"), F.col("response")).alias("response"))

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        packed = zstd.ZstdCompressionDict(words.value) if words.value else None
        compress = zstd.ZstdCompressor(level=level, dict_data=packed).compress
        out, path, size, count, done = None, "", 0, 0, []

        def close():
            nonlocal out
            if out is not None:
                out.close()
                done.append((path, count))
                out = None

        for batch in batches:
            for part in slices(batch, "html"):
                for row in part.to_pylist():
                    if out is None or size >= archive_bytes:
                        close()
                        path, size, count = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                        out = store.open_output_stream(path, compression=None)
                        if words.value:
                            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words.value)))
                            out.write(words.value)
                    size += out.write(compress(make_record(
                        row["page_id"], row["url"], row["html"], row["response"], date))) or 0
                    count += 1
        close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())],
                                         ["path", "records"])

    return keep(spark, rows.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """All records of the listed archives, read record by record."""
    fields = RECORDS if payload else RECORDS.rpartition(",")[0]
    names = [f.split()[0] for f in fields.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]
             for f in fields.split(", ")]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for row in read_archive(file):
                        rows.append(row[:len(names)])
                        size += 200 + len(row[-1] or b"") * payload
                        if size > 4 << 20:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, fields)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record says."""
    folder = run_dir(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(archives, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
