"""The jobs of this subpackage over a folder of Parquet tables, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language, leakage, main_text, near_dedup, packing, phrases, repeats, search, token_file, token_spans, toxicity, vector_dedup
from orderlens.llm.tokenizing import tokenizer_path
from orderlens.sources.tables import read_table
from orderlens.sources.workspace import new_run_folder


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents to a token file, and list what it holds by document."""
    path = new_run_folder(spark, "token-ids")
    token_file.write_token_file(read_table(spark, base, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_file.read_token_file(spark, path)


def _remainder(divisor: int):
    """A split of the documents that stays the same as rows are added."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = toxicity.train(docs, labels.where(_remainder(5) != 0))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", predicted)


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out."""
    docs = read_table(spark, base, "documents")
    model = language.train(docs.where(_remainder(4) != 2))
    return language.predict(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents whose sets of word pairs are alike by 80 in 100."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), shingle_words=2, percent=80)


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(read_table(spark, base, "embeddings"), least=0.95)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Find benchmark questions in all documents, whatever numbers, names and units they have there."""
    return leakage.benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def article_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, base, "pages"))


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each line of every document, counted in the encoding of the whole document."""
    return token_spans.section_token_counts(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packing.pack_pieces(pieces, capacity=1024)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier document holds."""
    kept = repeats.drop_repeats(read_table(spark, base, "documents"), words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark question best."""
    return search.best_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), top=50)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return phrases.collocations(read_table(spark, base, "documents"))
