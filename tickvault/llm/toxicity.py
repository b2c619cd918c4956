"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words, and beginnings of words for inflected terms, that
labelled toxic documents use and clean ones do not. Its trie is walked together
with a Levenshtein automaton: a state is the set of trie nodes that a word may
have reached and the edits spent on the way. States are kept, so each is worked
out once. Digits and signs inside a word are read as letters of it. What a hit
counts for depends on the words around it: in quotation marks, or near a verb of
reporting, a term is likely quoted rather than meant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.words import shingle_set
from tickvault.session import bound_batches, checkpoint_root

MAX_TOXIC, MAX_CLEAN = 3000, 6000     # labelled documents that the lexicon is learned from
SHORTEST, LONGEST = 4, 12             # characters of a learned word beginning
MIN_DOCS, MIN_SHARE = 3, 0.015        # toxic documents that must have a term, in number and share
MIN_RATIO, MIN_DEVIATION = 4.0, 4.5   # and how much more often than clean ones, also in standard deviations
SURE_RATIO = 50.0                     # from here on a term counts in full
MAX_TERMS = 2000
FUZZY_FROM = 4                        # a shorter term must match exactly
CONTEXT = 6                           # words on either side that are read for signs of quotation
WINDOW = 60                           # words within which hits add up to abuse
QUOTED, MISSPELLED = 0.2, 0.8         # what such a hit counts for
WORD = re.compile(r"[^\W\d_]+")
# digits and signs may stand for letters; what does not match as a whole is tried in smaller parts
RUN = re.compile(r"[^\W_]+(?:[-._'’@$€£!|+*#%&^~]+[^\W_]+)*")
PARTS = (re.compile(r"[^\W_]+(?:[@$€£!|+*#%&^~]+[^\W_]+)*"), WORD)
REPORTING = frozenset("""said says say wrote writes called calls quote quoted quotes word words term terms slur
insult insults means meaning defined reported alleged""".split())
QUOTES = "\"“”„«»‹›‘"


class LexiconAutomaton:
    """Matches words against the lexicon with at most one edit.

    A term ending in ``*`` matches every word that begins with it.
    """

    def __init__(self, terms: dict[str, tuple[float, bool]]):
        """``terms``: what each counts for, and whether misspellings of it count."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.terms = terms
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends[node] = term
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.found: list[float] = []                       # what a word that ends in this state counts for
        self.sticky: list[float] = []                      # and any word that has passed it
        self.misspelled: list[list[str]] = []              # terms that the letters so far are one edit away from
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        """The number of a state, after adding the nodes reached by leaving letters out."""
        state |= {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        key = frozenset(x for x in state if not (x[1] and (x[0], 0) in state))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            terms = [(self.ends[n], e) for n, e in key if n in self.ends and (not e or self.terms[self.ends[n]][1])]
            worth = [(t.endswith("*"), self.terms[t][0] * (MISSPELLED if e else 1)) for t, e in terms]
            self.found.append(max((w for _, w in worth), default=0.0))
            self.sticky.append(max((w for goes_on, w in worth if goes_on), default=0.0))
            self.misspelled.append([t for t, e in terms if e])
        return self.numbers[key]

    def _step(self, number: int, c: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.states[number]:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after |= {(child, 1) for child in self.children[node].values()} | {(node, 1)}
        self.steps[number][c] = found = self._number(after) if after else -1
        return found

    def _walk(self, word: str) -> Iterator[int]:
        now = self.start
        for c in word:
            now = self.steps[now].get(c) if c in self.steps[now] else self._step(now, c)
            if now < 0:
                return
            yield now
        yield -1

    def match(self, word: str) -> float:
        """What a word counts for: the worth of the term it is or nearly is, or 0."""
        best, last = 0.0, -1
        for now in self._walk(word):
            if now < 0:
                return max(best, self.found[last])
            best, last = max(best, self.sticky[now]), now
        return best

    def misspells(self, word: str) -> set[str]:
        """Terms that a word is one edit away from."""
        near, last = set(), -1
        for now in self._walk(word):
            if now < 0:
                return near | set(self.misspelled[last])
            near |= {t for t in self.misspelled[now] if t.endswith("*")}
            last = now
        return near


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, tuple[float, bool]]:
    """Terms much more common in toxic texts, with their worth.

    Of related beginnings and words the most telling one is taken, of equals the longest. A term that
    ordinary words of the clean texts nearly equal only counts as written.
    """
    def documents_with(texts: list[str]) -> Counter:
        found = Counter()
        for text in texts:
            own = set(WORD.findall(text.lower()))
            found.update({w for w in own if len(w) >= SHORTEST - 1}           # one letter less may be a misspelling
                         | {w[:k] + "*" for w in own for k in range(SHORTEST, min(LONGEST, len(w)) + 1)})
        return found

    found, ordinary = documents_with(toxic), documents_with(clean)
    rated = []
    for term, n in found.items():
        if len(term.rstrip("*")) < SHORTEST:
            continue
        usual = (ordinary[term] + 0.5) / (len(clean) + 1)
        share, expected = n / len(toxic), usual * len(toxic)
        if n >= MIN_DOCS and share >= MIN_SHARE and share >= MIN_RATIO * usual and n - expected >= MIN_DEVIATION * (expected + 0.5) ** 0.5:
            worth = min(1.0, float(np.log(share / usual) / np.log(SURE_RATIO)))
            telling = (share - usual) * share / (share + usual)
            rated.append((-round(5 * float(np.log(telling))), term.endswith("*"), -len(term), term, worth))
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for _, _, _, term, worth in sorted(rated):
        stem = term.rstrip("*")
        if stem not in beginnings and not any(stem[:k] + "*" in chosen for k in range(SHORTEST, len(stem) + 1)):
            chosen[term] = worth
            beginnings |= {stem[:k] for k in range(SHORTEST, len(stem) + 1)}
            if len(chosen) == MAX_TERMS:
                break
    terms = {t: (worth, len(t.rstrip("*")) >= FUZZY_FROM) for t, worth in chosen.items()}
    automaton = LexiconAutomaton(terms)
    crowded = set().union(*(automaton.misspells(w) for w in ordinary if not w.endswith("*")))
    return {t: (worth, fuzzy and t not in crowded) for t, (worth, fuzzy) in terms.items()}


def _words_in(run: str, automaton: LexiconAutomaton, level: int = 0) -> list[tuple[int, int, str, float]]:
    """``(start, end, word, worth)`` of the words in a run of letters, digits and signs.

    The run is one word if it counts for more than any of its parts.
    """
    whole = [(0, len(run), run, automaton.match(run))]
    if WORD.fullmatch(run):
        return whole
    parts = [(m.start() + start, m.start() + end, word, worth) for m in PARTS[level].finditer(run)
             for start, end, word, worth in _words_in(m[0], automaton, level + 1)]
    return whole if whole[0][3] > max((p[3] for p in parts), default=0.0) else parts


def abuse(text: str | None, automaton: LexiconAutomaton, known: dict[str, float]) -> tuple[float, float, float]:
    """How much abuse a whole text holds, the most within one window of words, and how much per 100 words."""
    lowered = (text or "").lower()
    own = set(RUN.findall(lowered))
    for run in own.difference(known):
        known[run] = max((worth for *_, worth in _words_in(run, automaton)), default=0.0)
    if not any(map(known.__getitem__, own)):
        return 0.0, 0.0, 0.0
    at, worth, words = [], [], []
    for m in RUN.finditer(lowered):
        if m[0].isalpha():
            words.append((m.start(), m.end(), m[0], known[m[0]]))
        else:
            words += [(m.start() + start, m.start() + end, *word) for start, end, *word in _words_in(m[0], automaton)]
    for i, (start, end, _, counts_for) in enumerate(words):
        if counts_for:
            near = words[max(0, i - CONTEXT):i + CONTEXT + 1]
            before, after = lowered[near[0][0]:start], lowered[end:near[-1][1] + 1]
            quoted = (any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                      or any(w in REPORTING for _, _, w, _ in near))
            at.append(i)
            worth.append(counts_for * (QUOTED if quoted else 1.0))
    total = np.concatenate(([0.0], np.cumsum(worth)))
    ends = np.searchsorted(at, np.array(at) + WINDOW)
    return float(total[-1]), float((total[ends] - total[:-1]).max()), float(100 * total[-1] / len(words))


@dataclass
class ToxicityModel:
    """The lexicon, and logistic weights of a constant and the logarithms of the amounts of abuse."""

    terms: dict[str, tuple[float, bool]] = field(default_factory=dict)
    weights: tuple[float, ...] = (-3.0, 2.0, 2.0, 1.0)

    def score(self, amounts: tuple[float, ...]) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, (1.0, *np.log1p(amounts))))))


def shingle_ends(text: str | None) -> tuple[int, int]:
    """The smallest and the largest hash of a text's word shingles."""
    shingles = shingle_set(text)
    return (int(shingles[0]), int(shingles[-1])) if len(shingles) else (0, 0)


def without_copies(ends: list[tuple[int, int]]) -> list[int]:
    """Places of texts to keep, so that what near copies share does not pass for a common term.

    Copies most likely agree in one of their ``shingle_ends``.
    """
    lows: set[int] = set()
    highs: set[int] = set()
    kept = []
    for i, (low, high) in enumerate(ends):
        if low not in lows and high not in highs:
            kept.append(i)
        lows.add(low)
        highs.add(high)
    return kept


def fit_weights(toxic: list[tuple[float, ...]], clean: list[tuple[float, ...]]) -> tuple[float, ...]:
    """Logistic weights that tell the amounts of abuse in toxic texts from those in clean ones."""
    x = np.array([(1.0, *np.log1p(amounts)) for amounts in toxic + clean])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    w, small = np.array(ToxicityModel().weights), 0.05 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - small @ w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + small, slope).clip(-3, 3)
    return tuple(w.tolist())


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What learning terms needs of each example: its distinct words, and how to know its copies."""
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(2)]
        words = [" ".join(sorted(set(WORD.findall(t.lower())))) for t in texts]
        low, high = zip(*map(shingle_ends, texts)) if texts else ((), ())
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(words, pa.string()),
                               pa.array(low, pa.uint64()).cast(pa.int64(), safe=False), pa.array(high, pa.uint64()).cast(pa.int64(), safe=False)],
                              names=["label", "digest", "words", "low", "high"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``MAX_TOXIC`` and ``MAX_CLEAN`` labelled documents, drawn by a hash of their ids.

    Their texts are read whole, in tasks: only distinct words and amounts of
    abuse come together. Rows of ``labels`` without an id or label are ignored;
    without examples of both kinds the lexicon stays empty.
    """
    checkpoint_root(bound_batches(docs.sparkSession))
    known = (labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
             .dropna().distinct())
    draw = lambda value, n: known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = draw(1, MAX_TOXIC).union(draw(0, MAX_CLEAN))
    examples = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("label", F.xxhash64("text").alias("digest"), "text").checkpoint())
    rows = sorted(map(tuple, examples.mapInArrow(_examples, "label int, digest long, words string, low long, high long").collect()))
    kinds = [[r for r in rows if r[0] == label] for label in (1, 0)]
    toxic, clean = ([kind[i] for i in without_copies([r[3:] for r in kind])] for kind in kinds)
    if not toxic or not clean:
        return ToxicityModel()
    model = ToxicityModel(learn_terms([r[2] for r in toxic], [r[2] for r in clean]))
    kept = {r[:2] for r in toxic + clean}

    def amounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = LexiconAutomaton(model.terms), {}
        for batch in batches:
            found = [(label, *abuse(text.as_py(), automaton, seen)) for label, digest, text in
                     zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)) if (label, digest) in kept]
            yield pa.RecordBatch.from_pylist([dict(zip(("label", "total", "most", "share"), f)) for f in found], schema=pa.schema(
                [("label", pa.int32()), *((n, pa.float64()) for n in ("total", "most", "share"))]))

    measured = sorted(map(tuple, examples.mapInArrow(amounts, "label int, total double, most double, share double").collect()))
    model.weights = fit_weights([r[1:] for r in measured if r[0] == 1], [r[1:] for r in measured if r[0] == 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for every whole text, one row per input row.

    Only the text decides. A null text is empty, and an empty text gets the
    score of one without hits. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = LexiconAutomaton(model.terms), {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                scores.append(model.score(abuse(text.as_py(), automaton, known)))
                if len(known) > 1_000_000:
                    known.clear()
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(score, "doc_id long, score double"))


def keep_harmless(docs: DataFrame, model: ToxicityModel, toxic_from: float, text_column: str = "text") -> DataFrame:
    """The rows whose text scores below ``toxic_from``, with all their columns."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = LexiconAutomaton(model.terms), {}
        for batch in batches:
            yield batch.filter(pa.array([model.score(abuse(t.as_py(), automaton, known)) < toxic_from
                                         for t in batch.column(at)], pa.bool_()))
            if len(known) > 1_000_000:
                known.clear()
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)
