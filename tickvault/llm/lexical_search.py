"""Find the documents that rank highest for each of a set of query texts.

A document is a vector with the impact of each query term in it; a query is a
vector of term weights, and the score is their product. Every task orders the
vectors it reads by length and cuts them into buckets. A bucket is skipped for a
query when the product of both lengths, the most the score can be, is below the
query's current last place, and so are all after it. Inside a bucket only
documents with one of the query's heaviest terms are looked at, as many terms as
it takes for the rest to be unable to reach that place. What may still reach it
is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000    # query texts, in UTF-8, that are taken through the documents together
BUCKET = 4096              # vectors in a bucket
SLICE = 4096               # documents whose words are held at once

# terms are runs of ASCII letters and digits and of everything outside ASCII
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Postings:
    """Which of the given terms stand in which documents, and how often; ``sizes`` counts all terms of each."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int]):
        words = [text_terms(t) for t in texts]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        number = vocabulary.get
        terms = np.fromiter((number(w, -1) for some in words for w in some), np.int64, int(self.sizes.sum()))
        docs = np.repeat(np.arange(len(words)), self.sizes)[terms >= 0]
        both, self.times = np.unique(docs * len(vocabulary) + terms[terms >= 0], return_counts=True)
        self.docs, self.terms = np.divmod(both, max(1, len(vocabulary)))


def _statistics(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last two places hold the number of documents with a term, and of terms in all
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE):
                found = Postings(batch.column(0).slice(lo, SLICE).to_pylist(), vocabulary)
                held[:-2] += np.bincount(found.terms, minlength=len(vocabulary))
                held[-2:] += (found.sizes > 0).sum(), found.sizes.sum()
        yield pa.record_batch([pa.array(np.arange(len(held))), pa.array(held)], names=["place", "n"])
    return count


class Ranking:
    """The best documents so far for each query, kept while vectors stream by."""

    def __init__(self, queries: list[Counter], weights: np.ndarray, k: int):
        self.k, self.queries = k, []
        for query in queries:
            terms = np.array(sorted(query, key=lambda t: (-query[t] * weights[t], t)), np.int64)
            self.queries.append((terms, np.array([query[t] for t in terms.tolist()], np.int64) * weights[terms]))
        # length of what is left of a query after its first i terms
        self.rest = [np.sqrt(np.append(np.cumsum((w.astype(float) ** 2)[::-1])[::-1], 0)) for _, w in self.queries]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]       # scores, ids

    def add(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Rank documents ``ids``, given the impacts of their terms, sorted by document."""
        lengths = np.sqrt(np.bincount(docs, impacts.astype(float) ** 2, len(ids)))
        order = np.argsort(-lengths, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_bucket = np.lexsort((place[docs], terms, place[docs] // BUCKET))
        docs, terms, impacts = place[docs][by_bucket], terms[by_bucket], impacts[by_bucket]
        ids, lengths = ids[order], lengths[order] * (1 + 1e-9)
        edges = np.searchsorted(docs // BUCKET, np.arange(-(-len(ids) // BUCKET) + 1))
        going = range(len(self.queries))
        for b, (lo, hi) in enumerate(zip(edges, edges[1:])):
            some = slice(b * BUCKET, (b + 1) * BUCKET)
            going = [q for q in going if self._bucket(q, ids[some], lengths[some], docs[lo:hi] - b * BUCKET, terms[lo:hi], impacts[lo:hi])]

    def _bucket(self, q: int, ids, lengths, docs, terms, impacts) -> bool:
        """Take a bucket into account for a query; false if it and all shorter vectors are out of reach."""
        (wanted, weights), rest, (scores, known) = self.queries[q], self.rest[q], self.best[q]
        last = int(scores[-1]) if len(scores) == self.k else 1
        if rest[0] * lengths[0] < last:
            return False
        first = int(np.argmax(rest * lengths[0] < last))          # terms without which the last place is out of reach
        starts, ends = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, "right")
        total = np.zeros(len(ids), np.int64)
        for i in range(len(wanted)):
            if i == first:                                        # from here on only documents that can still make it
                able = (total > 0) & (total + rest[i] * lengths >= last)
                if not able.any():
                    return True
            at = slice(starts[i], ends[i])
            total[docs[at]] += weights[i] * impacts[at]
        found = np.flatnonzero(total >= last) if first >= len(wanted) else np.flatnonzero(able & (total >= last))
        scores, known = np.concatenate([scores, total[found]]), np.concatenate([known, ids[found]])
        top = np.lexsort((known, -scores))[:self.k]
        self.best[q] = scores[top], known[top]
        return True


def _rank(vocabulary: dict[bytes, int], queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, weights, k)
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE):
                some = batch.slice(lo, SLICE)
                found = Postings(some.column(1).to_pylist(), vocabulary)
                size = 100 - 75 + 75 * found.sizes * n_docs // n_terms
                impacts = 1_000_000_000 * found.times // (1000 * found.times + 8 * size[found.docs])
                ranking.add(some.column(0).to_numpy(), found.docs, found.terms, impacts)
        for q, (scores, ids) in enumerate(ranking.best):
            yield pa.record_batch([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])
    return rank


def _rank_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """The best documents for a few query texts: ``query, doc_id, score``, with queries numbered from 0."""
    terms = [text_terms(t) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    queries = [Counter(map(vocabulary.__getitem__, some)) for some in terms]
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    held = docs.select("text").mapInArrow(_statistics(vocabulary), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    for row in held.collect():                       # one row for each term of the query texts
        counts[row["place"]] = row["n"]
    *found, n_docs, n_terms = counts.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found], np.int64)
    return (docs.filter("doc_id IS NOT NULL")
            .mapInArrow(_rank(vocabulary, queries, weights, n_docs, max(1, n_terms), k), "query long, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Takes ``doc_id, text`` and ``item_id, text``; returns ``item_id, rank, doc_id,
    score``, equal scores by ascending id. The score is BM25 in whole numbers:
    for each term of the item, its weight times its saturated frequency in the
    document, divided by the document's relative length. Items are taken in
    blocks of bounded size, each through all documents. Equal rows of items
    count once; texts that share an ``item_id`` are ranked one by one. Repeated
    documents are ranked side by side. Documents without an id count in the
    statistics but are not returned; null texts have no terms.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = items.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                                   f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _rank_block(docs, [r["text"] for r in rows], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                  .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.union(ranked)
    return found
