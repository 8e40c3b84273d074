"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and decides about all of them.  Its
result is written as Parquet and read again, so a lost executor costs at most one stage.
Rows without ``doc_id`` cannot be told apart, so no stage removes them.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import language, leakage, near_dedup, packing, toxicity
from orderlens.llm.tokenizing import tokenizer_path
from orderlens.sources.tables import read_table
from orderlens.sources.workspace import new_run_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are toxic more likely than not."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score(docs, model).where("score >= 0.5"))


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are in none of the languages of the corpus, or in no language at all."""
    return _without(docs, language.in_no_language(docs, language.train(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs, shingle_words=5, percent=80).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain benchmark questions."""
    return _without(docs, leakage.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    pieces = packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir`` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
