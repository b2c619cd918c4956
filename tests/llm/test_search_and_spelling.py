"""Byte-pair tables, spelling variants and ranked search against plain recomputation. All texts are made up."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tickvault.llm import lexical_search, prefix_bpe, spelling_variants

RNG = random.Random(11)
SIGNS = [" ", "  ", "\n", "\t", "a", "B", "'s", "'", "12", "é", "́", " the", "ing", "aaaa", ".", "漢", "😀", "İ", ",", "   ", "====", "<|endoftext|>"]


def mixed(n: int) -> str:
    return "".join(RNG.choice(SIGNS) for _ in range(n))


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("whole", pat_str=prefix_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_equal_those_of_plain_merging_and_decode_back(spark, ranks_path, whole):
    texts = [None, "", " ", *(mixed(RNG.randint(1, 60)) for _ in range(300)), "ab" * 50_000, mixed(40_000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, ids int")
    coded = docs.select("doc_id", "text", prefix_bpe.encode_text("text", ranks_path).alias("ids"))
    rows = coded.withColumn("decoded", prefix_bpe.decode_ids("ids", ranks_path)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == whole(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
    assert docs.limit(0).select(prefix_bpe.encode_text("text", ranks_path)).count() == 0


def test_edits_give_the_ids_of_the_new_text(ranks_path, whole):
    coder = prefix_bpe.ByteBpe(ranks_path)
    for _ in range(400):
        text, new = mixed(RNG.randint(0, 80)), mixed(RNG.randint(0, 3))
        a = RNG.randint(0, len(text))
        b = RNG.choice([a, len(text), min(len(text), a + 4)])
        start, stop = (len(text[:i].encode()) for i in (a, b))
        assert coder.edit(text.encode(), whole(text), start, stop, new.encode()) == whole(text[:a] + new + text[b:])


def test_tables_grow_and_change_in_place(ranks_path):
    vocabulary = prefix_bpe.ByteBpe(ranks_path).vocabulary
    data = "".join(RNG.choice("aeiourstnl") for _ in range(3000)).encode()
    table = prefix_bpe.PrefixTable(vocabulary, data[:1000])
    table.append(data[1000:])
    assert table.ids() == vocabulary.merge(data)
    assert table.replace(1500, 1503, b"xyz!") < 600
    assert table.data == data[:1500] + b"xyz!" + data[1503:] and table.ids() == vocabulary.merge(table.data)


def one_edit(word: str) -> set[str]:
    letters = "abcdeéz"
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
            | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


@pytest.mark.parametrize("common", [2e-4, 0.02, 1.0])
def test_variants_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(spelling_variants, "COMMON", common)
    counts = {"".join(RNG.choice("aabbcdeé") for _ in range(RNG.choice([1, 2, 4, 5, 5, 6, 6, 7]))): RNG.randint(3, 40) for _ in range(2500)}
    counts |= {"abcab" * 2000: 3, "abcab" * 2000 + "z": 9}
    rows = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    found = {r.word: r for r in spelling_variants.group_variants(rows).collect()}
    assert set(found) == set(counts)
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = (one_edit(word) if len(word) < 99 else set(counts) - {word} if word[:99] == ("abcab" * 20)[:99] else set()) & counts.keys()
        if len(word) > 99:
            near[word] = {w for w in near[word] if len(w) > 99}
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))


def test_words_are_counted_over_whole_texts(spark):
    texts = ["École école ÉCOLE straße", "naïve naive1naive_Naive", None, "", "word " * 70_000, "École"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    words = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    assert dict(spelling_variants.count_words(docs, 4, 1).collect()) == {w: n for w, n in words.items() if len(w) >= 4}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket, block", [(4096, 4_000_000), (7, 500)])
def test_ranking_equals_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "SLICE", 10 * bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in ("é", "X", "7", "on", "ar")]
    text = lambda n: RNG.choice([" ", ", ", "-"]).join(words[min(99, int(RNG.expovariate(0.04)))] for _ in range(n))
    docs = [(i, text(RNG.randint(1, 60))) for i in range(900)] + [(900, None), (901, ""), (902, text(60_000)), (None, text(30))]
    docs += [(1000 + i, docs[i][1]) for i in range(40)] + [docs[3]]
    items = [(i, text(RNG.randint(1, 40))) for i in range(30)] + [(30, None), (31, "unseen words"), (32, docs[3][1])]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3),
                                          spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(docs, items, 10)


def test_ranking_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
