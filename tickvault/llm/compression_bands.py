"""Quality rules for documents, with compression ratios as the verdict.

Repetitive text compresses far better than prose and random text far worse.
What counts as usual depends on length, so each band holds for texts or chunks
from a given number of bytes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.words import hash_windows, hash_words

# (bytes from, lowest ratio, highest ratio) of compressed to plain size. From 1280 bytes on, the upper limits lie between
# prose and random letters; in shorter texts only random letters and digits stand out.
BANDS = ((0, 0.0, 9.0), (128, 0.35, 1.05), (256, 0.32, 0.88), (512, 0.29, 0.75), (1024, 0.27, 0.65), (1280, 0.27, 0.60),
         (2048, 0.25, 0.57), (4096, 0.22, 0.54), (16384, 0.20, 0.50))
CHUNK = 4096               # bytes of a chunk; a rest under a quarter of it is not judged
BAD_CHUNKS = 0.25          # a larger share of chunks outside their band rejects a text
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
    ("ratio", pa.float64()), ("bad_chunks", pa.float64())])


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window found more than once."""
    windows = hash_windows(hash_words(words), width)
    if not len(windows):
        return 0
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[where] > 1)
    edge[again] += 1
    edge[again + width] -= 1
    return int((np.cumsum(edge) > 0).sum())


def in_band(n_bytes: int, ratio: float) -> bool:
    low, high = next((lo, hi) for least, lo, hi in reversed(BANDS) if n_bytes >= least)
    return low <= ratio <= high


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The counts and verdict for one text, in the order of the result's columns."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio = len(compressor.compress(data)) / max(1, len(data))
    chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
    chunks = [c for c in chunks if 4 * len(c) >= CHUNK] if len(data) > CHUNK else []
    bad = sum(not in_band(len(c), len(compressor.compress(c)) / len(c)) for c in chunks) / max(1, len(chunks))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed,
            not failed and in_band(len(data), ratio) and bad <= BAD_CHUNKS, ratio, bad)


def _judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        if batch.num_rows:
            columns = zip(*(judge(t.as_py(), compressor) for t in batch.column(1)))
            yield pa.record_batch([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(SCHEMA)[1:]))],
                                  schema=SCHEMA)


def compression_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge every whole text; one row per input row.

    ``base_failed`` marks texts of under 50 words or with over half their words
    in repeated three-word windows. ``kept`` is false for those and for texts
    whose ``ratio``, or the ratio of too many chunks, is outside its band.
    A null text counts as empty and fails. Ids may be null or repeated; other
    columns are ignored.
    """
    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(_judge_all, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunks double"))
