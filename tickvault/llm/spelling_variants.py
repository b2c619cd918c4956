"""Group words with the spelling they most likely stand for.

Words that differ by one code point are found through variable-length grams. A
gram starts at every code point of a word and grows as long as what it covers is
frequent among all words, so grams are short where they are rare and long where
they are common. Which grams a single edit can touch is known for every place of
a word. All others stay the same in both words, so two words are compared only if
they agree on the two rarest grams that some edit leaves alone. Every pair is then
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nsmallest

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root

WORD = re.compile("[a-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 4   # code points in a gram
COMMON = 2e-4              # share of all grams from which one is extended
KNOWN = 1e-5               # share from which a gram's frequency is looked up; at most 2 / KNOWN grams are
HELD = 500_000             # distinct words or grams a task counts before it passes them on
FIRST, LAST = "\x02", "\x03"


def _counted(found: Iterator[Iterable[str]]) -> Iterator[pa.RecordBatch]:
    """Count words or grams; counts are passed on when a task holds many of them, and at its end."""
    held = Counter()
    for more in found:
        held.update(more)
        if len(held) > HELD:
            yield pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
    yield pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_column: str = "text") -> DataFrame:
    """Words of all whole texts that occur often enough: ``word, n``.

    Words are runs of Latin letters up to U+00FF, of which only A-Z are
    lower-cased. Null and empty texts have none; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(WORD.findall(text.as_py().encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
                        for batch in batches for text in batch.column(0) if text.is_valid)
    return (docs.select(F.col(text_column)).mapInArrow(count, "word string, n long")
            .filter(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def gram_frequencies(words: DataFrame) -> dict[str, float]:
    """Share among all grams of their length, for the grams that have at least ``KNOWN``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted([padded[i:i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(padded) - size + 1)]
                        for batch in batches for padded in (FIRST + w + LAST for w in batch.column(0).to_pylist()))
    total = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] / total for r in grams.filter(F.col("n") >= KNOWN * total).collect()}


def word_grams(word: str, frequent: dict[str, float]) -> list[tuple[float, str, int, int]]:
    """A word's grams as (frequency, gram, start, end), in places of the word with a mark on either side."""
    padded, found = FIRST + word + LAST, []
    for start in range(len(padded) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(padded) and end - start < LONGEST and frequent.get(padded[start:end], 0) >= COMMON:
            end += 1
        found.append((frequent.get(padded[start:end], 0), padded[start:end], start, end))
    return found


def edit_keys(word: str, frequent: dict[str, float]) -> tuple[set[int], set[int]]:
    """Keys that a word shares with every word one edit away.

    For each edit the two rarest grams that it leaves alone make a key. The
    first set holds those for a replaced and for an inserted code point, the
    second those for a replaced and for a deleted one: of two words that are
    near, one has a key in its first set that the other has in its second.
    """
    # an edit touches at most LONGEST grams, so the rarest few decide
    rare = nsmallest(LONGEST + 2, word_grams(word, frequent))
    size = len(word)
    replaced, inserted, deleted = set(), set(), set()
    for at in range(1, size + 1):
        left = [g for g in rare if g[3] <= at or g[2] > at][:2]
        replaced.add((size, "r", *((gram, start) for _, gram, start, _ in left)))
        deleted.add((size - 1, "i", *((gram, start - (start > at)) for _, gram, start, _ in left)))
    for gap in range(1, size + 2):
        left = [g for g in rare if g[3] <= gap or g[2] >= gap][:2]
        inserted.add((size, "i", *((gram, start) for _, gram, start, _ in left)))
    digest = lambda keys: {xxhash.xxh3_64_intdigest(repr(k).encode("utf-8", "surrogatepass")) >> 1 for k in keys}
    return digest(replaced | inserted), digest(replaced | deleted)


def _keys(frequent: Broadcast):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 10_000):
                some = batch.slice(lo, 10_000)
                both = [edit_keys(w, frequent.value) for w in some.column(0).to_pylist()]
                yield pa.record_batch([*some.columns, *(pa.array([list(b[i]) for b in both], pa.list_(pa.int64())) for i in (0, 1))],
                                      names=["word", "n", "from_keys", "to_keys"])
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, both ways round: ``word, n, near, near_n``."""
    frequent = words.sparkSession.sparkContext.broadcast(gram_frequencies(words))
    keyed = words.select("word", "n").mapInArrow(_keys(frequent), "word string, n long, from_keys array<long>, to_keys array<long>").checkpoint()
    left = keyed.select("word", "n", F.explode("from_keys").alias("key"))
    right = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("to_keys").alias("key"))
    pairs = left.join(right, "key").filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.union(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's forms lead in the end: ``word, root``. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Give each word of ``word, n`` the form it is probably a variant of.

    Returns ``word, form, root, n, n_near, form_n``. The form is the most
    frequent word one inserted, deleted or replaced code point away, the first
    in code-point order among equals, if it is at least twice as frequent; else
    null. ``root`` is where a word's forms end. Counts of repeated words add up;
    null words are left out, and a null count is 0.
    """
    checkpoint_root(words.sparkSession)
    words = (words.filter("word IS NOT NULL").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).checkpoint()
    forms = (found.filter(-F.col("best.order") >= 2 * F.col("n"))
             .select("word", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")))
    return (words.join(found.select("word", "n_near"), "word", "left").join(forms.join(_roots(forms), "word"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
