"""Token ids in binary shard files: byte planes, compressed apart, behind a chunk index.

A shard holds the ids of its documents one after another in chunks of ``CHUNK`` ids.
Each chunk is transposed into four byte planes (all first bytes, all second bytes, ...)
and every plane is a Zstandard frame of its own, since the high bytes hardly vary.

Layout: ``MAGIC``, the planes, the document table (an Arrow stream of keys and token
counts), the chunk index (an offset for every plane and one for the end, as unsigned
64-bit integers), and last the number of ids, the offset of the table, the offset of
the index and ``MAGIC`` again. Shards are in ascending order of document keys.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.store import file_system, fresh_path, read, stored
from panelrisk.llm.tokens import default_vocabulary, encoder
from panelrisk.llm.words import strings

MAGIC = b"IDPLANE1"
CHUNK = 1 << 16
FOOTER = struct.Struct("<QQQ8s")
END_ID = 2


class ShardWriter:
    """Writes one shard to an open binary stream."""

    def __init__(self, out, key_type: pa.DataType) -> None:
        self.out, self.key_type = out, key_type
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.pending, self.held = [], 0
        self.offsets, self.at, self.n_ids = [], 0, 0
        self.keys, self.lengths = [], []
        self._put(MAGIC)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.n_ids += len(ids) // 4
        self.pending.append(ids)
        self.held += len(ids)
        if self.held >= 4 * CHUNK:
            data = b"".join(self.pending)
            whole = len(data) - len(data) % (4 * CHUNK)
            for start in range(0, whole, 4 * CHUNK):
                self._chunk(data[start:start + 4 * CHUNK])
            self.pending, self.held = [data[whole:]], len(data) - whole

    def _chunk(self, data: bytes) -> None:
        for plane in np.frombuffer(data, np.uint8).reshape(-1, 4).T:
            self.offsets.append(self.at)
            self._put(self.compressor.compress(plane.tobytes()))

    def close(self) -> None:
        if self.held:
            self._chunk(b"".join(self.pending))
        table = self.at
        self.offsets.append(table)
        batch = pa.record_batch([pa.array(self.keys, self.key_type), pa.array(self.lengths, pa.int64())], names=["key", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        self._put(sink.getvalue().to_pybytes())
        index = self.at
        self._put(np.array(self.offsets, "<u8").tobytes())
        self._put(FOOTER.pack(self.n_ids, table, index, MAGIC))


def read_shard(file) -> Iterator[tuple[object, bytes]]:
    """Key and ids (little-endian unsigned 32-bit) of each document of a shard, a chunk in memory at a time."""
    end = file.size() - FOOTER.size
    n_ids, table, index, magic = FOOTER.unpack(file.read_at(FOOTER.size, end))
    if magic != MAGIC:
        raise ValueError("not a token shard")
    offsets = np.frombuffer(file.read_at(end - index, index), "<u8").tolist()
    decompressor = zstandard.ZstdDecompressor()
    chunks = iter(range(0, len(offsets) - 1, 4))

    def chunk(k: int) -> bytes:
        data, base = file.read_at(offsets[k + 4] - offsets[k], offsets[k]), offsets[k]
        planes = [decompressor.decompress(data[offsets[k + i] - base:offsets[k + i + 1] - base]) for i in range(4)]
        return np.array([np.frombuffer(p, np.uint8) for p in planes]).T.tobytes()

    held, at = b"", 0
    with pa.ipc.open_stream(file.read_at(index - table, table)) as stream:
        documents = stream.read_all()
    for key, n in zip(documents["key"].to_pylist(), documents["n_tokens"].to_pylist(), strict=True):
        parts, missing = [held[at:at + 4 * n]], 4 * n - len(held[at:at + 4 * n])
        at += 4 * n
        while missing:
            held = chunk(next(chunks))
            at = min(missing, len(held))
            parts.append(held[:at])
            missing -= at
        yield key, b"".join(parts)


def write_shards(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write every document's ids, each followed by ``end_id``, in ascending key order.

    Returns the table of shards: ``shard`` (their order), ``path``, ``n_docs``, ``n_tokens``
    and ``start`` (ids in earlier shards). A null text is empty; null keys come first, and
    rows with equal keys stay together. A task that runs again writes another file, and
    only files of finished tasks are listed.
    """
    folder = fresh_path(docs.sparkSession, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        encode, writer = encoder(vocabulary).encode, None
        end = struct.pack("<I", end_id)
        path = f"{base}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(path)
                writer = ShardWriter(out, batch.column(0).type)
            for k, ids in zip(batch.column(0).to_pylist(), encode(strings(batch.column(1))), strict=True):
                writer.add(k, ids + end)
        if writer:
            writer.close()
            out.close()
            row = {"shard": TaskContext.get().partitionId(), "path": path, "n_docs": len(writer.keys), "n_tokens": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    shards = stored(ordered.mapInArrow(write, "shard int, path string, n_docs long, n_tokens long"), "token-shard-list")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def map_shards(shards: DataFrame, root: str, columns: Callable, schema: str) -> DataFrame:
    """A row for each document in the shards, one shard per task: ``columns(key, start, ids)`` as a dictionary."""
    fields = shards.sparkSession.createDataFrame([], schema).schema

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        store, _ = file_system(root)
        for batch in batches:
            for shard in batch.to_pylist():
                rows, start = [], shard["start"]
                with store.open_input_file(shard["path"]) as file:
                    for key, ids in read_shard(file):
                        rows.append(columns(key, start, ids))
                        start += len(ids) // 4
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return shards.repartition(max(1, shards.count())).mapInArrow(load, schema)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' ids to shards and read them back: place, count and checksum of each document's ids."""
    shards = write_shards(read(spark, folder, "documents"), default_vocabulary())
    digest = lambda key, start, ids: {"doc_id": key, "start": start, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
    return map_shards(shards, fresh_path(spark, "reads"), digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
