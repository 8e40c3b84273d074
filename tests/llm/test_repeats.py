"""Repeated passages and packed shuffles, on small rows made up for the tests."""

import random

import pytest

from orderlens.llm import packed, repeats

DOCS = "doc_id long, text string, name string, key int"  # the last two clash with names used inside


def kept_words(rows: list[tuple[int | None, str | None]], size: int) -> list[tuple]:
    """Every window looked up among the windows of all documents."""
    split = [(i, (text or "").encode().split()) for i, text in rows]
    least: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - size + 1 if i is not None else 0):
            window = tuple(words[k : k + size])
            least[window] = min(i, least.get(window, i))
    found = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - size + 1 if i is not None else 0):
            if least[tuple(words[k : k + size])] < i:
                gone |= set(range(k, k + size))
        found.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("chunk, buckets, most", [(1 << 21, 1 << 21, 4096), (50, 200, 3)])
def test_repeats_equal_a_lookup_of_every_window(spark, monkeypatch, chunk, buckets, most):
    monkeypatch.setattr(repeats, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(packed, "BUCKET_ENTRIES", buckets)
    monkeypatch.setattr(packed, "MOST_BUCKETS", most)
    pick = random.Random(5)
    passages = [[f"w{pick.randint(0, 9)}" for _ in range(pick.randint(3, 30))] for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \n\t"), (None, "w1 " * 40), (903, "é " * 30), (3, "é " * 9)]
    for k in range(80):
        words = [w for _ in range(pick.randint(0, 5)) for w in [*pick.choice(passages), f"x{pick.randint(0, 99)}"]]
        rows.append((pick.randint(0, 60), pick.choice([" ", "  ", "\n"]).join(words)))
    rows += rows[-5:]
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], DOCS).repartition(5)
    found = sorted([tuple(r) for r in repeats.drop_repeats(docs, words=7).collect()], key=str)
    assert found == kept_words(rows, 7)


def test_words_that_differ_in_case_are_no_repeat(spark):
    rows = [(1, "One two three four"), (2, "one two three four"), (3, "x One two three"), (4, "two THREE four two three four")]
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], DOCS)
    found = sorted([tuple(r) for r in repeats.drop_repeats(docs, words=3).collect()], key=str)
    assert found == kept_words(rows, 3) == [(1, rows[0][1], 4, 0), (2, "one", 4, 3), (3, "x", 4, 3), (4, "two THREE four", 6, 3)]


def test_no_rows(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], DOCS), words=7).collect() == []
