"""Web archives with one Zstandard frame per record and a shared dictionary.

Each archive starts with a skippable frame that holds the dictionary, built from the
archive's first records; every record is then a frame of its own, compressed with it.
Payloads that occur more than once are stored once: the others revisit that record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import file_system, fresh_path, read, stored
from panelrisk.llm.words import utf8

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # of an archive's first records, for its dictionary
REVISIT_BYTES = 0  # shorter payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None) -> str:
    """A version 8 UUID that carries the page's id; a page without one gets a random UUID."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    n = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=(n >> 62) << 80 | 8 << 76 | 2 << 62 | n & (1 << 62) - 1)}>"


def page_of(record: str) -> int | None:
    found = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:"))
    if found.version != 8:
        return None
    n = (found.int >> 80 & 3) << 62 | found.int & (1 << 62) - 1
    return n - (1 << 64) if n >> 63 else n


def to_record(page_id: int | None, url: bytes, html: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps only the headers of the response."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    kind, body = ("response", http + html) if refers_to is None else ("revisit", http)
    head = [b"WARC/1.1", f"WARC-Type: {kind}".encode(), f"WARC-Record-ID: {record_id(page_id)}".encode(),
            f"WARC-Date: {date}".encode(), b"WARC-Target-URI: " + b"".join(url.split()),
            f"WARC-Payload-Digest: {digest}".encode()]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}".encode(), f"WARC-Profile: {PROFILE}".encode()]
    head += [b"Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}".encode()]
    return b"\r\n".join(head) + b"\r\n\r\n" + body + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> bytes:
    """A dictionary built from records; a few alike are too little to train on and serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=3, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES] or b"WARC/1.1"


def write_records(out, records: Iterator[bytes]) -> int:
    """Write an archive to a binary stream; returns the number of records."""
    sample, size, count = [], 0, 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    raw = dictionary(sample)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw))
    for part in (sample, records):
        for record in part:
            out.write(compressor.compress(record))
            count += 1
    return count


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame")
    shared = zstandard.ZstdCompressionDict(file.read(size))
    stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True, closefd=False)
    held = b""

    def upto(n: int) -> bool:
        nonlocal held
        parts, have = [held], len(held)
        while have < n and (more := stream.read(max(1 << 16, n - have))):
            parts.append(more)
            have += len(more)
        held = b"".join(parts)
        return have >= n

    while upto(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not upto(len(held) + 1):
                raise ValueError("record without an end of headers")
        lines = held[:end].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        length = int(head["Content-Length"])
        if not upto(end + 8 + length):
            raise ValueError("record ends early")
        yield head, held[end + 4:end + 4 + length]
        held = held[end + 8 + length:]


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the largest page id with the same payload, null for that page itself.

    Repeated rows of that page are all stored. A page without an id revisits any page that
    has one; pages of which none has an id are all stored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html").withColumn("payload", F.unhex(F.sha1(payload)))
    again = (keyed.filter(F.octet_length(payload) >= least_bytes).groupBy("payload")
             .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when(~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to"))
    return keyed.join(again, "payload", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write an archive per task and return their list (``path``, ``n_records``).

    A null payload is empty. A task that runs again writes another file; only files of
    finished tasks are listed.
    """
    folder = fresh_path(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (to_record(i, url, html, refers_to, date) for b in batches for i, url, html, refers_to in
                   zip(b.column(0).to_pylist(), utf8(b.column(1)), utf8(b.column(2)), b.column(3).to_pylist(), strict=True))
        first = next(records, None)
        if first is None:
            return
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(path) as out:
            n = write_records(out, (r for part in ([first], records) for r in part))
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([n], pa.int64())})

    return stored(with_revisits(pages, least_bytes).mapInArrow(write, "path string, n_records long"), "archive-list")


def read_archives(archives: DataFrame, root: str) -> DataFrame:
    """What the records say of each page, an archive per task."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(root)
        names = [c.split()[0] for c in READ.split(", ")]
        schema = pa.schema([(n, pa.string() if n in ("payload_digest", "record_type") else pa.int64()) for n in names])
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(path) as file:
                for head, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: a payload differs from its digest")
                    refers_to = page_of(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
                    rows.append((page_of(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], refers_to))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(load, READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    return read_archives(write_archives(read(spark, folder, "pages")), fresh_path(spark, "reads"))
