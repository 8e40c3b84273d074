"""Ranked search on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from orderlens.llm import search

DOCS = "doc_id long, text string, rank int, n string"  # the last two clash with names used inside
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, found = Counter(t for _, c in counts for t in c), []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("cells, leaf, at_once", [(1 << 23, 32, 1000), (400, 2, 3)])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, cells, leaf, at_once):
    monkeypatch.setattr(search, "TRIE_CELLS", cells)
    monkeypatch.setattr(search, "LEAF", leaf)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(4)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(3000)]
    docs: list[tuple] = [(900, None), (901, ""), (902, "..."), (None, "w1 w2 w3"), (903, "W1É-w1é_w2" * 50)]
    docs += [(pick.randint(0, 250), " ".join(pick.choices(words, k=pick.randint(1, 60)))) for _ in range(300)]
    docs += docs[-20:]
    items: list[tuple] = [(k, " ".join(pick.choices(words, k=12))) for k in range(6)] + [(7, None), (8, "nowhere"), (9, "w1"), (None, "w2 w5"), (9, "w1")]
    found = search.best_matches(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top=15)
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(docs, items, 15)


def test_search_skips_most_of_a_trie(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    counts = (rng.random((4000, 60)) < 1 / np.arange(1, 61)).astype(np.int32)
    counts[17, 40:50] = 3
    trie, scored = search.Trie(np.arange(4000), np.full(4000, 100), counts), []
    real = search.Trie.scores
    monkeypatch.setattr(search.Trie, "scores", staticmethod(lambda w, c, n: scored.append(len(c)) or real(w, c, n)))
    best = trie.search(np.arange(40, 50), np.full(10, 1000), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 1)
    assert best[1].tolist() == [17] and sum(scored[1:]) < 2000


def test_no_rows(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_matches(none, one).collect() == [] == search.best_matches(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect()
