"""Language identification with string kernels.

Two texts are alike to the degree that the same character n-grams of several
lengths occur in both (a blended-spectrum presence kernel, scaled so that every
text is fully like itself). Comparing with a few hundred landmark texts instead
of all training texts gives Nyström features, on which one kernel ridge
regression per language is fitted against all others. Texts are scored window
by window as products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 2000              # characters scored at a time
GRAMS = (1, 2, 3)          # lengths of the n-grams
BINS = 4096                # hashed n-grams
MAX_EXAMPLES = 400         # training windows of each language
MAX_LANGUAGES = 200
SALTS = 32                 # the draw within a language is first made in this many parts
LANDMARKS = 256
RIDGE = 1e-2
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a blank."""
    table = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if chr(i).isalpha():
            table[i] = ord(chr(i).lower()[0])
    return table


def letters_of(text: str | None) -> np.ndarray:
    """Lower-case letters of a text with one blank for each run of other characters; empty without letters."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]
    blank = codes == 32
    if blank.all():
        return np.zeros(0, np.uint32)
    return np.concatenate(([32], codes[~(blank & np.concatenate(([True], blank[:-1])))], [32])).astype(np.uint32)


def presence(windows: list[np.ndarray]) -> np.ndarray:
    """One row for each window: which hashed n-grams occur, scaled to length 1."""
    x = np.zeros((len(windows), BINS), np.float32)
    for row, codes in zip(x, windows):
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            gram = (gram[:len(codes) - n + 1] * np.uint32(0x9E3779B1)) + codes[n - 1:]
            if n in GRAMS:
                row[((gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(20)] = 1
            gram = gram[:max(0, len(codes) - n)]
    return x / np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))


def cut(codes: np.ndarray) -> list[np.ndarray]:
    return [codes[i:i + WINDOW] for i in range(0, len(codes), WINDOW)]


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray          # presence rows of the landmark windows
    weights: np.ndarray            # from likeness with each landmark to a score for each language

    def scores(self, windows: list[np.ndarray]) -> np.ndarray:
        return (presence(windows) @ self.landmarks.T) @ self.weights


def fit_languages(examples: list[tuple[str, np.ndarray]]) -> LanguageModel:
    """Fit one regression per language on ``(language, letters)`` windows."""
    languages = sorted({lang for lang, _ in examples})
    if not examples:
        return LanguageModel([], np.zeros((0, BINS), np.float32), np.zeros((0, 0), np.float32))
    x = presence([codes for _, codes in examples])
    y = np.array([[float(lang == one) for one in languages] for lang, _ in examples])
    order = np.argsort([sum(lang == other for other, _ in examples[:i]) for i, (lang, _) in enumerate(examples)],
                       kind="stable")          # the first of each language, then the second, and so on
    landmarks = x[order[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ landmarks.T).astype(np.float64) @ root
    balance = 1 / y.sum(axis=0)[y.argmax(axis=1)]
    weighted = features * balance[:, None]
    fitted = np.linalg.solve(weighted.T @ features + RIDGE / len(languages) * np.eye(root.shape[1]), weighted.T @ y)
    return LanguageModel(languages, landmarks, (root @ fitted).astype(np.float32))


def learn_languages(docs: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit a model on at most ``MAX_EXAMPLES`` documents of each language, drawn by a hash of the text.

    Each gives one window, from a place that the hash decides. Rows without a
    text, letters or language are ignored.
    """
    def one_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [letters_of(t) for t in batch.column(1).to_pylist()]
            at = [d % max(1, len(t) - WINDOW + 1) for d, t in zip(batch.column(2).to_pylist(), text)]
            yield pa.record_batch([batch.column(0), pa.array([t[i:i + WINDOW].tobytes() for i, t in zip(at, text)], pa.binary())],
                                  names=["lang", "codes"])

    draw = F.pmod(F.xxhash64(text_column), F.lit(1 << 40))
    order = Window.partitionBy("lang").orderBy("draw")
    part = Window.partitionBy("lang", F.col("draw") % SALTS).orderBy("draw")
    labelled = docs.select(F.col(label_column).cast("string").alias("lang"), F.col(text_column).alias("text"),
                           draw.alias("draw")).dropna()
    first = (labelled.select("lang", "draw").distinct().withColumn("rank", F.row_number().over(part))
             .filter(F.col("rank") <= MAX_EXAMPLES))           # one language may hold most documents
    chosen = (first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MAX_EXAMPLES)
              .orderBy("rank", "lang").limit(MAX_EXAMPLES * MAX_LANGUAGES)
              .select("lang", "draw"))
    rows = (labelled.join(F.broadcast(chosen), ["lang", "draw"]).select("lang", "text", "draw")
            .dropDuplicates(["lang", "draw"]).mapInArrow(one_window, "lang string, codes binary").collect())
    examples = sorted((r["lang"], bytes(r["codes"])) for r in rows if r["codes"])
    return fit_languages([(lang, np.frombuffer(codes, np.uint32)) for lang, codes in examples])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text, one row per input row.

    The scores of all windows are averaged by their length. A text that is null
    or has no letter is ``und`` with score 0, as is every text if nothing was
    learned. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((batch.num_rows, max(1, len(model.languages))))
            length, held, rows = np.zeros(batch.num_rows), [], []

            def flush() -> None:
                sizes = np.array([len(w) for w in held])
                np.add.at(total, rows, model.scores(held) * sizes[:, None])
                np.add.at(length, rows, sizes)
                held.clear()
                rows.clear()
            for i, text in enumerate(batch.column(1) if model.languages else ()):
                for window in cut(letters_of(text.as_py())):
                    held.append(window)
                    rows.append(i)
                    if len(held) == 512:
                        flush()
            if held:
                flush()
            mean = total / np.maximum(1, length)[:, None]
            names = [model.languages[k] if n else UNKNOWN for k, n in zip(mean.argmax(axis=1), length)]
            score = np.where(length > 0, mean.max(axis=1).clip(0, 1), 0.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])
    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
