"""Find benchmark items inside documents.

Every run of words as long as an item is a window that might be that item. A
document shorter than the item is one window as a whole:

1. Fixed-size tables tell how many items hold a shingle, and of which lengths. A
   window too poor in shingles of items as long as itself goes no further.
2. The remaining windows and all items get 64-bit SimHash fingerprints. The
   fingerprint is indexed by four blocks of 16 bits. Two fingerprints within
   the radius agree in some block up to a few bits, and items are listed under
   every such value, so the join finds all fingerprints within the radius.
3. Candidates are compared exactly, by shingles weighted by how few items have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.words import hash_windows, hash_words, mix, text_words
from tickvault.session import bound_batches, checkpoint_root

BUCKETS = 1 << 20          # size of the table of item shingles
BLOCKS = 4
RADIUS = 15                # fingerprints further apart are not compared
SIMILARITY = 0.8
WIDTH = 5


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _weights(shingles: np.ndarray, items_with: np.ndarray) -> np.ndarray:
    return 1 / np.maximum(1, items_with[_buckets(shingles)]).astype(np.float64)


def simhash(shingles: np.ndarray, weights: np.ndarray) -> int:
    """Each bit says which value of it has more weight among the shingles."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * (weights @ bits) > weights.sum()).view("<u8")[0])


def similarity(a: np.ndarray, b: np.ndarray, items_with: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    both, either = np.intersect1d(a, b), np.union1d(a, b)
    return float(_weights(both, items_with).sum() / max(1e-12, _weights(either, items_with).sum()))


def _blocks(fingerprint: int) -> list[int]:
    return [fingerprint >> 16 * i & 0xFFFF for i in range(BLOCKS)]


FLIPS = np.array([sum(1 << i for i in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), k)])


def _item_shingles(text: str | None) -> tuple[int, np.ndarray]:
    hashes = hash_words(text_words(text, lower=True))
    return len(hashes), hash_windows(hashes, min(WIDTH, max(1, len(hashes))))


def _list_items(items_with):
    """Rows (n_words, block, value, item_id, shingles), one for each value within reach of an item."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, shingles = _item_shingles(text)
                if n:
                    blocks = _blocks(simhash(shingles, _weights(shingles, items_with.value)))
                    total = len(FLIPS) * BLOCKS
                    yield pa.record_batch([
                        pa.array(np.full(total, n, np.int32)), pa.array(np.repeat(np.arange(BLOCKS, dtype=np.int32), len(FLIPS))),
                        pa.array(np.concatenate([b ^ FLIPS for b in blocks]).astype(np.int32)),
                        pa.array([item_id] * total, pa.int64())], names=["n_words", "block", "value", "item_id"])
    return rows


def _most_in_a_row(run: np.ndarray, size: int) -> int:
    """The most hits among ``size`` consecutive places, from the running count of hits."""
    return int((run[size:] - run[:-size]).max()) if size < len(run) else int(run[-1])


def _likely_windows(items_with, lengths_with, lengths):
    """Rows (doc_id, start, n_words, fingerprint, shingles) of windows that may be similar to an item of ``n_words``."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int32()),
                        ("fingerprint", pa.int64()), ("shingles", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, of_length = items_with.value, lengths_with.value
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes, out = hash_words(text_words(text.as_py(), lower=True)), []
                for width in sorted({min(WIDTH, n) for n in lengths}):
                    shingles = hash_windows(hashes, width)
                    held_by = of_length[_buckets(shingles)]
                    hit = held_by != 0
                    if not hit.any():
                        continue
                    run = np.concatenate(([0], np.cumsum(hit)))
                    fits = {n: min(n, len(hashes)) - width + 1 for n in lengths if min(WIDTH, n) == width}
                    if _most_in_a_row(run, max(fits.values())) < SIMILARITY * min(fits.values()):
                        continue
                    for n, size in fits.items():
                        run = np.concatenate(([0], np.cumsum(held_by >> np.uint64(n % 64) & np.uint64(1), dtype=np.int64)))
                        found = run[size:] - run[:-size]
                        # shingles of no such item weigh most, so they are a fifth of a similar window at most
                        for start in np.flatnonzero(found >= SIMILARITY * size):
                            own = shingles[start:start + size]
                            out.append((doc_id, int(start), n, simhash(own, _weights(own, known)), own.tobytes()))
                if out:
                    columns = [list(c) for c in zip(*out)]
                    columns[3] = np.array(columns[3], np.uint64).view(np.int64)
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return rows


def _compare(items_with):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, start, item_words, own, item_id, text = (batch.column(i) for i in range(6))
            n_words = pa.array([len(a.as_buffer()) // 8 + min(WIDTH, n) - 1 for a, n in zip(own, item_words.to_pylist())], pa.int32())
            alike = [similarity(np.frombuffer(a.as_buffer(), np.uint64), _item_shingles(b.as_py())[1], items_with.value)
                     for a, b in zip(own, text)]
            yield pa.record_batch([doc_id, item_id, start, n_words, pa.array(alike, pa.float64())],
                                  names=["doc_id", "item_id", "start_word", "n_words", "similarity"])
    return compare


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The best match of each item in each document that holds it.

    Returns ``doc_id, item_id, start_word, n_words, similarity`` for every pair
    with a weighted shingle similarity of at least ``SIMILARITY``. ``n_words`` is
    the length of the passage in the document. Items shorter than a shingle are
    matched as one. Nulls, texts without words and empty
    tables match nothing; rows without an id cannot be reported and are left
    out. Repeated rows give one result. Other columns are ignored.
    """
    spark = bound_batches(docs.sparkSession)
    checkpoint_root(spark)
    items = items.select(F.col(item_id_column).cast("long").alias("item_id"),
                         F.col(item_text_column).alias("item_text")).dropna().distinct()

    def shingle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n, shingles = _item_shingles(text)
                if n:
                    found = np.unique(_buckets(shingles))
                    yield pa.record_batch([pa.array(found), pa.array(np.full(len(found), n, np.int32))],
                                          names=["bucket", "n_words"])
    buckets = items.select("item_text").mapInArrow(shingle_buckets, "bucket long, n_words int").checkpoint()
    lengths = [r[0] for r in buckets.select("n_words").distinct().orderBy("n_words").collect()]
    counts, masks = np.zeros(BUCKETS, np.uint32), np.zeros(BUCKETS, np.uint64)
    held = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.expr("bit_or(shiftleft(1L, n_words % 64))").alias("mask"))
    for row in held.toLocalIterator():                                  # never more rows than buckets
        counts[row["bucket"]], masks[row["bucket"]] = row["n"], row["mask"] & 0xFFFFFFFFFFFFFFFF
    items_with, lengths_with = map(spark.sparkContext.broadcast, (counts, masks))

    windows = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).dropna()
               .mapInArrow(_likely_windows(items_with, lengths_with, lengths),
                           "doc_id long, start long, n_words int, fingerprint long, shingles binary").checkpoint())
    listed = items.mapInArrow(_list_items(items_with), "n_words int, block int, value int, item_id long")
    block = F.posexplode(F.array(*(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int")
                                   for i in range(BLOCKS)))).alias("block", "value")
    pairs = (windows.select("doc_id", "start", "n_words", block).join(listed, ["n_words", "block", "value"])
             .select("doc_id", "start", "n_words", "item_id").distinct())
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "start_word", "n_words")
    return (pairs.join(windows.select("doc_id", "start", "n_words", "shingles"), ["doc_id", "start", "n_words"])
            .join(items, "item_id").select("doc_id", "start", "n_words", "shingles", "item_id", "item_text")
            .mapInArrow(_compare(items_with), "doc_id long, item_id long, start_word long, n_words int, similarity double")
            .filter(F.col("similarity") >= SIMILARITY)
            .withColumn("rank", F.row_number().over(best)).filter("rank = 1").drop("rank"))
