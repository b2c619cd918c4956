"""Pack documents into token sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full ones. What remains is a
histogram of at most ``LENGTH - 1`` lengths, so the plan is made on counts
alone, whatever the number of documents:

1. Short combinations of lengths that fill a sequence exactly are listed.
2. Non-negative least squares finds how often to use each, so that together
   they reproduce the histogram. The counts are rounded down.
3. The lengths left over are packed greedily, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.tokens import shared_encoder
from tickvault.session import bound_batches, checkpoint_root

LENGTH = 4096
COMBINED = 96              # most frequent lengths from which triples are formed
STEPS = 300                # iterations of the least-squares fit
SALTS = 64                 # numbering of equal lengths is split this many ways


def _cut(tokenizer: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                some, rows = batch.slice(lo, 2048), []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode_all(some.column(1))):
                    rows += [(doc_id, at, min(length, len(ids) - at), zlib.crc32(ids[at:at + length].tobytes()), len(ids))
                             for at in range(0, len(ids), length)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def combinations_that_fill(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Pairs and triples of present lengths, and fours of common ones, that fill a sequence exactly."""
    length = len(counts) - 1
    have = np.flatnonzero(counts)
    found = {(int(a), length - int(a)) for a in have if 2 * a <= length and counts[length - a]}
    common = have[np.argsort(-counts[have], kind="stable")][:COMBINED].tolist()
    for a, b in combinations_with_replacement(sorted(common), 2):
        if a + b < length and counts[length - a - b]:
            found.add(tuple(sorted((a, b, length - a - b))))
    return sorted(found)


def repeat_counts(combos: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares, rounded down to what is there."""
    if not combos:
        return np.zeros(0, np.int64)
    rows = np.concatenate([np.array(c) for c in combos])
    cols = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    target = np.bincount(cols, counts[rows], len(combos))
    x = np.full(len(combos), max(1e-3, counts.sum() / len(rows) / len(combos)))
    for _ in range(STEPS):                                  # multiplicative steps keep x from turning negative
        fitted = np.bincount(rows, x[cols], len(counts))
        x *= target / np.maximum(1e-12, np.bincount(cols, fitted[rows], len(combos)))
    left, times = counts.copy(), np.zeros(len(combos), np.int64)
    for i in np.argsort(-x, kind="stable"):
        parts, need = np.unique(combos[i], return_counts=True)
        times[i] = min(int(x[i] + 0.5), *(left[parts] // need).tolist())
        left[parts] -= times[i] * need
    return times


def plan_sequences(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces of each length go; ``counts`` has their number by length, up to a sequence's.

    Rows are (length, first, last, sequence, offset, per sequence): pieces
    numbered ``first`` to ``last - 1`` of a length fill consecutive sequences,
    so many in each, side by side from the offset. There are at most a few
    rows for each length, however many pieces there are.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    combos = combinations_that_fill(left)
    groups = [(int(n), c) for n, c in zip(repeat_counts(combos, left), combos) if n]
    for n, combo in groups:
        np.subtract.at(left, list(combo), n)
    while left.any():
        room, combo, have = size, [], left.copy()
        while room:
            fit = np.flatnonzero(have[:room + 1])
            if not len(fit):
                break
            longest = int(fit[-1])
            times = int(min(have[longest], room // longest))
            combo += [longest] * times
            have[longest] -= times
            room -= times * longest
        parts, need = np.unique(combo, return_counts=True)
        n = int((left[parts] // need).min())
        left[parts] -= n * need
        groups.append((n, tuple(combo)))
    used, sequence, plan = np.zeros(size + 1, np.int64), 0, []
    for n, combo in groups:
        offset = 0
        for part, times in zip(*np.unique(combo, return_counts=True)):
            first = int(used[part])
            used[part] += n * times
            plan.append((int(part), first, int(used[part]), sequence, offset, int(times)))
            offset += int(part * times)
        sequence += n
    return plan


def _place(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(sorted(plan.value), np.int64).reshape(-1, 6)
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (2, 5))
            _, first, _, sequence, offset, each = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            k = number - first
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + k // each), pa.array(offset + k % each * length)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Encode every whole text and give each piece its place in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``: a document's ids from ``start`` on stand at ``offset`` in the
    sequence. Sequences are filled from 0 without gaps and padded at the end.
    Every id is in exactly one piece. A null or empty text is its end id alone.
    Ids may be null or repeated; other columns are ignored.
    """
    spark = bound_batches(docs.sparkSession)
    checkpoint_root(spark)
    pieces = (docs.select(F.col(id_column).cast("long"), F.col(text_column))
              .mapInArrow(_cut(tokenizer, length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SALTS))).checkpoint())
    held = pieces.groupBy("length", "salt").count()
    counts = np.zeros(length + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    full, counts[length] = int(counts[length]), 0
    plan = [(n, a, b, s + full, o, e) for n, a, b, s, o, e in plan_sequences(counts)]
    plan = spark.sparkContext.broadcast(plan + [(length, 0, full, 0, 0, 1)])
    before = held.withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count"))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    return (pieces.withColumn("number", F.row_number().over(order) - 1)
            .join(before.drop("count"), ["length", "salt"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", F.col("number") + F.col("before"))
            .mapInArrow(_place(plan), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                        "sequence_id long, offset long"))
