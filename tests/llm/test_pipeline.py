"""All stages of the corpus pipeline on a small corpus made up for the test, and on empty tables."""

import random

import pytest

import corpus_pipeline
from orderlens.llm import language, leakage, main_text, near_dedup, phrases, repeats, search, token_file, token_spans, vector_dedup
from orderlens.llm.tokenizing import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string"
ENGLISH = "the old house stands near a quiet river where children play with their dogs until evening comes and lights shine through every window while people walk home slowly".split()
FRENCH = "la vieille maison se trouve près du fleuve tranquille où les enfants jouent avec leurs chiens jusqu'au soir quand toutes les fenêtres brillent et chacun rentre chez soi".split()
QUESTION = "Which grey bridge did engineer Paul Stone finish after 14 years of work on the northern canal?"
RUSSIAN = "Все люди рождаются свободными и равными в своем достоинстве и правах."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts (ids below 100), then one document for each reason to be removed.  The insults are made up for the test."""
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choices(FRENCH if k % 3 == 0 else ENGLISH, k=60)), "fr" if k % 3 == 0 else "en", "s") for k in range(100)]
    toxic = [(k, " ".join([*pick.choices(ENGLISH, k=20), "you stupid worthless idiot", *pick.choices(ENGLISH, k=20)]), "en", "s") for k in range(100, 140)]
    removed = [(200, RUSSIAN, None, "s"), (201, "12 345 !", None, None), (202, rows[7][1] + " again", "en", "s"), (203, f"{rows[8][1][:150]} {QUESTION}", "en", "s")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + toxic + removed, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] >= 100)) for r in rows + toxic if r[0] % 5]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == columns
        gone.append({r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()})
        docs = kept
    assert gone == [set(range(100, 140)), {200, 201}, {202}, {203}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus).select("doc_id").collect()} == set(range(100))


def test_short_texts_are_in_some_language(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    short = spark.createDataFrame([(1, "De."), (2, "日本"), (3, ""), (4, None), (5, RUSSIAN)], "doc_id long, text string")
    assert {r.doc_id for r in language.in_no_language(short, language.train(docs)).collect()} == {3, 4, 5}
    assert {r.doc_id for r in language.in_no_language(short, None).collect()} == {3, 4}


def test_empty_tables(spark, corpus, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    docs, items = spark.read.parquet(f"{scratch}/documents.parquet"), spark.read.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
    token_file.write_token_file(docs, f"{scratch}/ids", tokenizer_path("word_bpe_49k.json"), end_id=1)
    results = [
        token_file.read_token_file(spark, f"{scratch}/ids"),
        near_dedup.near_duplicates(docs, shingle_words=2),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), least=0.95),
        token_spans.section_token_counts(docs, tokenizer_path("byte_bpe_50k.json")),
        leakage.benchmark_leaks(docs, items),
        repeats.drop_repeats(docs, words=13),
        search.best_matches(docs, items, top=50),
        phrases.collocations(docs),
    ]
    assert [found.count() for found in results] == [0] * len(results)
