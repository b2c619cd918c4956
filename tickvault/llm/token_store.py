"""Token ids in shard files that can be searched without being unpacked.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per binary digit, highest first, where each plane sorts the ids before
it by their digit. With a running count of ones, any id can be read, counted or
located in as many steps as there are planes. A file has only the planes that its
largest id needs. Each plane is compressed in blocks, and a question opens only
the blocks that it touches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tokens import shared_encoder

MAGIC = b"WVM2"
BLOCK = 1 << 16            # bits of a plane that are compressed together
SHARD_TOKENS = 1 << 20     # a shard is closed at this many ids; a document is never split
FILE_SCHEMA = "part int, start long, n_tokens long, content binary"


def pack_shard(ids: np.ndarray) -> bytes:
    """The file content for a sequence of ids."""
    planes = int(ids.max()).bit_length() if len(ids) else 0
    now = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    compressor = zstandard.ZstdCompressor(level=3)
    out = [MAGIC, struct.pack("<QB", len(ids), planes)]
    for plane in reversed(range(planes)):
        ones = (now >> plane) & 1 != 0
        starts = range(0, len(ones), BLOCK)
        blocks = [compressor.compress(np.packbits(ones[i:i + BLOCK], bitorder="little").tobytes()) for i in starts]
        counts = np.cumsum([0, *(np.count_nonzero(ones[i:i + BLOCK]) for i in starts)])
        out += [counts.astype("<u8").tobytes(), np.array([len(x) for x in blocks], "<u4").tobytes(), *blocks]
        now = np.concatenate((now.compress(~ones), now.compress(ones)))
    return b"".join(out)


class Plane:
    """One plane of bits, in compressed blocks with the ones before each."""

    def __init__(self, content: bytes, at: int, n: int):
        n_blocks = -(-n // BLOCK)
        self.counts = np.frombuffer(content, "<u8", n_blocks + 1, at)
        at += 8 * (n_blocks + 1)
        ends = at + 4 * n_blocks + np.cumsum([0, *np.frombuffer(content, "<u4", n_blocks, at)], dtype=np.int64)
        self.end, self.zeros = int(ends[-1]), n - int(self.counts[-1])
        open_block = zstandard.ZstdDecompressor().decompress
        self.block = lru_cache(2)(lambda k: open_block(content[ends[k]:ends[k + 1]]))

    def ones(self, i: int) -> int:
        """Ones among the first ``i`` bits."""
        k, rest = divmod(i, BLOCK)
        if not rest:
            return int(self.counts[k])
        whole, odd = divmod(rest, 8)
        bits = self.block(k)
        part = (bits[whole] & ((1 << odd) - 1)).bit_count() if odd else 0
        return int(self.counts[k]) + int.from_bytes(bits[:whole], "little").bit_count() + part

    def bits(self) -> np.ndarray:
        """The whole plane, packed into bytes."""
        return np.frombuffer(b"".join(map(self.block, range(len(self.counts) - 1))), np.uint8)


class TokenShard:
    """Reads, counts and locates ids in the content of one shard file."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token shard")
        self.n, n_planes = struct.unpack_from("<QB", content, 4)
        self.planes: list[Plane] = []
        at = 13
        for _ in range(n_planes):
            self.planes.append(Plane(content, at, self.n))
            at = self.planes[-1].end

    def __len__(self) -> int:
        return self.n

    @staticmethod
    def _find(plane: Plane, n: int, bit: int, k: int) -> int:
        """Position of the bit equal to ``bit`` that has ``k`` such bits before it."""
        low, high = 0, n
        while low < high:
            mid = (low + high) // 2
            ones = plane.ones(mid + 1)
            low, high = (low, mid) if (ones if bit else mid + 1 - ones) > k else (mid + 1, high)
        return low

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for plane in self.planes:
            ones = plane.ones(i)
            bit = plane.ones(i + 1) - ones
            value = 2 * value + bit
            i = plane.zeros + ones if bit else i - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for plane, digit in zip(self.planes, reversed(range(len(self.planes)))):
            a, b = plane.ones(start), plane.ones(end)
            start, end = (plane.zeros + a, plane.zeros + b) if value >> digit & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``end``."""
        if value < 0 or value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def locate(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` of an id, from 0; -1 if there are not as many."""
        if not 0 <= k < self.count(value):
            return -1
        i = self._range(value, 0, self.n)[0] + k
        for plane, digits in zip(reversed(self.planes), range(len(self.planes))):
            bit = value >> digits & 1
            i = self._find(plane, self.n, bit, i - plane.zeros if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        n_planes = len(self.planes)
        kind = np.uint16 if n_planes <= 16 else np.uint32
        now = np.zeros(self.n, kind)
        for digit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.bits(), count=self.n, bitorder="little").view(bool)
            before = np.empty_like(now)
            before[np.flatnonzero(~ones)] = now[:plane.zeros]
            before[np.flatnonzero(ones)] = now[plane.zeros:] | kind(1 << digit)
            now = before
        return now.astype("<u4")


def _pack_documents(tokenizer: str):
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("content", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, doc_ids, size, start = shared_encoder(tokenizer), [], [], 0, 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in held], "<i8").tobytes()
            known = np.array([x is not None for x in doc_ids], np.uint8).tobytes()
            keys = np.array([x or 0 for x in doc_ids], "<i8").tobytes()
            content = struct.pack("<Q", len(held)) + keys + known + lengths + pack_shard(np.concatenate(held))
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                                    pa.array([size], pa.int64()), pa.array([content], pa.binary())], schema=schema)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                some = batch.slice(lo, 2048)
                part = some.column(0)[0].as_py()
                for doc_id, ids in zip(some.column(1).to_pylist(), encoder.encode_all(some.column(2))):
                    held.append(ids)
                    doc_ids.append(doc_id)
                    size += len(ids)
                    if size >= SHARD_TOKENS:
                        yield close()
                        held, doc_ids, size, start = [], [], 0, start + size
        if held:
            yield close()
    return pack


def write_token_store(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text and write shard files to the table at ``path``.

    Shards follow each other in ascending id order, rows without an id first.
    A null text is empty and leaves only its end id. Repeated rows are kept, and
    rows with one id follow each other by their texts.
    Each row of the table is one shard, with the content of its file.
    """
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(_pack_documents(tokenizer), FILE_SCHEMA).write.parquet(path))


def split_content(content: bytes) -> tuple[list[int | None], np.ndarray, TokenShard]:
    """Document ids, their lengths and the ids of a shard's content."""
    n = struct.unpack_from("<Q", content)[0]
    keys, known = np.frombuffer(content, "<i8", n, 8), np.frombuffer(content, np.uint8, n, 8 + 8 * n)
    lengths = np.frombuffer(content, "<i8", n, 8 + 9 * n)
    return [k if ok else None for k, ok in zip(keys.tolist(), known)], lengths, TokenShard(content[8 + 17 * n:])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids, lengths, shard = split_content(content.as_py())
            ends = np.cumsum(lengths)
            data = memoryview(shard.ids().tobytes())
            sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(before + ends - lengths, pa.int64()),
                                   pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: where its ids start in the corpus, how many, and their checksum."""
    shards = spark.read.parquet(path)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    # one row for each partition of the writing job, so it stays small
    return (shards.join(F.broadcast(parts), "part").select(F.col("before") + F.col("start"), "content")
            .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
