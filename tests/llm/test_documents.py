"""Token files, packing, near-duplicates, leaks and classifiers on small rows made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm import language, leakage, near_dedup, packing, token_file, token_spans, toxicity, words
from orderlens.llm.tokenizing import PieceEncoder, tokenizer_path

DOCS = "doc_id long, text string, start string, rank int"  # the last two clash with names used inside
ODD = ["", None, "one", "  two  spaces \n here ", "it's A,B <|endoftext|> x", "ÀÉ ß é 日本 語", "LONG " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(7 * k % 50, text, "s", 1) for k, text in enumerate(ODD)], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_whole_ids(name):
    encoder = PieceEncoder(tokenizer_path(name))
    direct = Tokenizer.from_file(tokenizer_path(name))
    texts = [t or "" for t in ODD] + ["a \t b", "x''s 's", "²½ 12ab a1,b", "tail "]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_odd_mixtures(name):
    parts = ["a", "B", "é", "É", "×", " ", "  ", "\n", "\n\n", "\t", "\x85", "\xa0", "\u2003", "“", "日", "'", "'s", "|", "<|endoftext|>", ".", "=", "\u0338", "1", "word", "\r\n"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 9))) for _ in range(5000)]
    direct = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in PieceEncoder(tokenizer_path(name)).encode(texts)] == [d.ids for d in direct]


def test_a_word_is_kept_once_whatever_marks_follow():
    encoder = PieceEncoder(tokenizer_path("word_bpe_49k.json"))
    encoder.encode([f" word{mark}" for mark in ("", ".", ",", "!", "...", ".\nThen", "\nThen")])
    assert sum("word" in piece for piece in encoder.known) == 1


def test_token_file_round_trip(spark, odd, scratch):
    token_file.write_token_file(odd.union(odd.limit(0)), f"{scratch}/ids", tokenizer_path("word_bpe_49k.json"), end_id=1)
    direct, place = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), 0
    found = {r.doc_id: r for r in token_file.read_token_file(spark, f"{scratch}/ids").collect()}
    for row in sorted(odd.collect()):
        ids = np.array([*direct.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert found[row.doc_id][1:] == (place, len(ids), zlib.crc32(ids.tobytes()))
        place += len(ids)
        assert token_file.read_document(spark, f"{scratch}/ids", row.doc_id).tolist() == ids.tolist()
    assert token_file.read_document(spark, f"{scratch}/ids", 1) is None is token_file.read_document(spark, f"{scratch}/ids", -5)


def test_elias_fano_returns_every_value():
    for values in ([5], [0, 0, 0], [3, 9, 9, 1000, 10**12], np.cumsum(np.random.default_rng(0).integers(0, 900, 3000)).tolist()):
        packed = token_file.EliasFano.of(np.array(values))
        assert packed.values(len(values)).tolist() == values
        assert [packed[i] for i in range(0, len(values), 97)] == values[::97]


def test_packing_has_no_gaps_and_few_sequences(spark, odd):
    rows = packing.pack_pieces(packing.token_pieces(odd, tokenizer_path("byte_bpe_50k.json"), 2, 64), 64).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) == -(-sum(ends.values()) // 64)
    direct, pieces = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces.setdefault(row.doc_id, []).append(row)
    assert len(pieces) == len(ODD)
    for doc in odd.collect():
        ids, place = np.array([*direct.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for row in pieces[doc.doc_id]:
            assert (row.start, row.ids_crc32) == (place, zlib.crc32(ids[place : place + row.length].tobytes()))
            place += row.length
        assert place == len(ids) and (len(ids) > 64 or len(pieces[doc.doc_id]) == 1)


def test_plan_uses_each_length_as_often_as_it_occurs():
    pick = random.Random(1)
    for _ in range(20):
        counts = {pick.randint(1, 60): pick.randint(1, 9) for _ in range(15)}
        used: dict[int, int] = {}
        for parts, times in packing.plan_sequences(counts, 60):
            assert sum(x * k for x, k in parts.items()) <= 60
            for x, k in parts.items():
                used[x] = used.get(x, 0) + k * times
        assert used == counts
    assert packing.plan_sequences({30: 2, 20: 1, 10: 1}, 60) == [({30: 2}, 1), ({20: 1, 10: 1}, 1)]


def test_crossing_tokens_go_to_the_section_with_most_characters(odd):
    spans = np.array([[0, 4], [4, 10], [10, 12]])
    counts, crossing = token_spans.attribute(spans, np.array([0, 5, 11]))
    assert counts.tolist() == [1, 2, 0] and crossing.tolist() == [0, 2, 0]
    rows = token_spans.section_token_counts(odd, tokenizer_path("byte_bpe_50k.json")).groupBy("doc_id").sum("n_tokens", "n_chars").collect()
    direct, texts = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), {r.doc_id: r.text or "" for r in odd.collect()}
    assert all(r[1:] == (len(direct.encode(texts[r.doc_id]).ids), len(texts[r.doc_id])) for r in rows)


def similar_groups(rows: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    """The smallest id linked to each id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("together, merged", [(24_000_000, 4_000), (3_000, 5)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, together, merged):
    monkeypatch.setattr(near_dedup, "TOGETHER_CHARS", together)
    monkeypatch.setattr(near_dedup, "LONGEST_MERGED", merged)
    pick = random.Random(3)
    base = [[f"w{pick.randint(0, 300)}" for _ in range(60)] for _ in range(6)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, " \t")]
    for k in range(5, 125):
        words = list(base[k % 6])
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(60)] = f"x{pick.randint(0, 10**6)}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], DOCS)
    found = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == similar_groups(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pages_with_a_common_frame_are_not_confirmed_together(spark):
    frame, rows = " ".join(f"frame{k}" for k in range(70)), []
    for k in range(60):
        own = [f"own{k}x{i}" for i in range(30)]
        rows += [(2 * k, f"{frame} {' '.join(own)}"), (2 * k + 1, f"{frame} {' '.join(own[:-1])} other{k}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = spark.createDataFrame([(i, 0) for i, _ in rows], "node long, component long")
    found = near_dedup.finer_groups(docs, groups, 2, 80).collect()
    assert {r.node: r.component for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_with_other_values_must_repeat_them(spark):
    asked = "Young Tom Baker has 12 apples and gives Anna 3 kg of sugar before Tom walks 1,200 meters home."
    docs = [
        (1, f"Before it. {asked} After it."),
        (2, "Young Mia Stone has 7 apples and gives Paul 44 lb of sugar before Mia walks 9 miles home."),
        (3, "Young Mia Stone has 7 apples and gives Paul 44 lb of sugar before Otto walks 9 miles home."),
        (4, "Nothing of this kind is in here, but it has 12 apples and some sugar."),
        (5, None),
        (None, asked),
    ]
    questions = spark.createDataFrame([(10, asked), (11, None), (12, "Too short.")], "item_id long, text string")
    found = leakage.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), questions).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 10, True), (2, 10, False)]


def leaks(spark, docs: list[str], question: str) -> list[tuple[int, int, bool]]:
    """``doc_id``, ``n_words`` and ``verbatim`` of the documents, numbered from 0, that contain the question."""
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = leakage.benchmark_leaks(rows, spark.createDataFrame([(1, question)], "item_id long, text string"))
    return sorted((r.doc_id, r.n_words, r.verbatim) for r in found.collect())


def test_a_changed_word_hides_no_leak_wherever_it_stands(spark):
    asked = "which old river runs past seven grey stone towers before it meets a wide green lake".split()
    copy = " ".join([*asked[:8], "brown", *asked[9:]])
    docs = [" ".join(["so"] * k + [copy]) for k in range(8)]
    assert leaks(spark, docs, " ".join(asked)) == [(k, 15, True) for k in range(8)]


def test_leaks_with_words_put_in_or_other_values_after_them(spark):
    asked = "when the baker John Smith sells nine small loaves at noon then his friend John Smith carries them home again".split()
    docs = [
        " ".join([*asked[:11], "quickly", *asked[11:]]),
        " ".join([*asked[:14], "Big", *asked[14:]]),
        " ".join([*asked[:14], "Otto Paul sleeps until 7"]),
        " ".join([*asked[:14], "Otto Paul", *asked[16:]]),
    ]
    assert leaks(spark, docs, " ".join(asked)) == [(0, 20, True), (1, 20, True), (2, 14, True)]


def test_a_common_phrase_is_no_leak(spark):
    asked = "What is the value of the expression 3 plus 4?"
    docs = ["Nobody knows what is the value of the old house.", "So what is the value of the expression 8 plus 5?"]
    assert leaks(spark, docs, asked) == [(1, 10, False)]


def test_short_questions_and_lists_of_numbers_are_found_as_they_are(spark):
    docs = ["Quiz: What is the capital of France? Paris.", "What is the capital of Spain?", "So 1 2 3 5 8 13 21 34 55 89 next", "1 2 3 5 8 13 21 34 55 90"]
    assert leaks(spark, docs, "What is the capital of France?") == [(0, 6, True)]
    assert leaks(spark, docs, "1, 2, 3, 5, 8, 13, 21, 34, 55, 89") == [(2, 10, True)]
    assert leaks(spark, docs, "Capital of France?") == [(0, 3, True)]
    assert leaks(spark, ["So he said yes and left."], "Yes") == []


def test_classifiers_on_held_out_rows(spark, data_dir):
    from orderlens.llm import queries

    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()}
    held = [r for r in queries.toxicity_scores(spark, f"{data_dir}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) / len(held) > 0.95
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    held = [r for r in queries.languages(spark, f"{data_dir}/sf0.01").collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.95


def test_stems_are_the_first_bytes_of_words():
    texts = words.as_text(pa.array(["reading readings re", "", None, "re  Reading", "x"]))
    found = words.hash_words(texts, 0, 5, words.ALPHANUMERIC, stem_bytes=7)
    reading, readings, re_, again, reading_too, x = found.stems.tolist()
    assert reading == readings == reading_too and re_ == again == found.hashes[2] and x == found.hashes[5]
    assert found.hashes[0] != found.hashes[1]


def test_classifiers_without_anything_to_learn(spark, odd):
    unlabelled = spark.createDataFrame([(7, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(odd, toxicity.train(odd, unlabelled)).collect()} == {0.5}
    assert language.train(odd.withColumn("lang", odd["text"]).where("false")) is None
    assert {r.lang_pred for r in language.predict(odd, None).collect()} == {"und"}
