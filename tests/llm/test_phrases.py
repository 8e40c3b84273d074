"""Collocations on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from orderlens.llm import packed, phrases

DOCS = "doc_id long, text string, lang string, n int, phrase int"  # the last two clash with names used inside


def by_hand(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        n, rank = sum(c for p, c in seen.items() if len(p) == 1), []
        for p, a in seen.items():
            if len(p) == 1 or a < least or any(len(q) == 3 and p in (q[:2], q[1:]) and len(p) == 2 and c >= least and 100 * c >= 50 * a for q, c in seen.items()):
                continue
            score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            rank.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rank)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("chunk, buckets", [(1 << 20, 1 << 21), (100, 300)])
def test_collocations_equal_counts_by_hand(spark, monkeypatch, chunk, buckets):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(packed, "BUCKET_ENTRIES", buckets)
    pick = random.Random(2)
    words = ["New", "york", "city", "the", "É", "é", "of", "x-1", "\U0001f600", "ｚ"]
    rows = [(1, None, "en"), (2, "", None), (3, " .,\t", "fr"), (4, "new york city " * 30, "en")]
    for k in range(5, 120):
        text = "".join(pick.choice(words) + pick.choice([" "] * 8 + ["\t ", ". ", "\n", "!"]) for _ in range(pick.randint(0, 40)))
        rows.append((k % 90, text.rstrip(), pick.choice(["en", "en", "de", None])))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS).repartition(4)
    found = sorted(tuple(r) for r in phrases.collocations(docs, least=5, best=40).collect())
    assert found == by_hand(rows, 5, 40)


def test_collided_fingerprints_are_counted_again(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b a b c d", "en", 1, 2)], DOCS)
    real, seeds = phrases._counted, []

    def collided_once(docs, least, seed):
        seeds.append(seed)
        found = real(docs, least, seed)
        return found.selectExpr("lang", "size", "key", "phrase", "'z' AS other", "n") if seed == 0 else found

    monkeypatch.setattr(phrases, "_counted", collided_once)
    assert {tuple(r) for r in phrases.frequent_sequences(docs, 2).collect()} == {("en", 0, None, 6), ("en", 1, "a", 2), ("en", 1, "b", 2), ("en", 2, "a b", 2)}
    assert seeds == [0, 1]


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
