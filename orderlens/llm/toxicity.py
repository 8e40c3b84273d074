"""A toxicity score from the words of a text.

Logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal:
every coordinate has its own learning rate, and an L1 term keeps most weights at exactly
zero, so the model is a short list of weights that goes to every task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import ALPHANUMERIC, as_text, hash_words, mix, row_of, text_runs

FEATURE_BITS = 22

#: The first bytes of a word count as a feature too, since many languages inflect or compound words.
STEM_BYTES = 7

#: A feature of fewer training texts than this is left out: it can only be learnt by heart.
LEAST_TEXTS = 3


def text_features(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of every word, word stem, word pair and pair with one word skipped."""
    words = hash_words(texts, first, last, ALPHANUMERIC, STEM_BYTES)
    row, h = row_of(words.bounds), words.hashes
    rows, features = [row, row], [mix(h ^ np.uint64(1)), mix(words.stems ^ np.uint64(2))]
    for step in (1, 2):
        near = row[step:] == row[:-step]
        rows.append(row[step:][near])
        features.append(mix(h[:-step][near] * np.uint64(2 * step + 1) + h[step:][near]))
    return np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1, passes: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights and the intercept for texts given as distinct features."""
    seen = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    for features in texts:
        seen[features] += 1
    texts = [features[seen[features] >= LEAST_TEXTS].astype(np.int64) for features in texts]
    z, n, w = (np.zeros(1 << FEATURE_BITS) for _ in range(3))
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    bias = np.log(share / (1 - share))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(texts)):
            f = texts[k]
            g = 1 / (1 + np.exp(-np.clip(bias + w[f].sum(), -30, 30))) - labels[k]
            old = n[f]
            new = old + g * g
            zf = z[f] + g - (np.sqrt(new) - np.sqrt(old)) / alpha * w[f]
            z[f], n[f] = zf, new
            w[f] = np.where(np.abs(zf) <= l1, 0, -(zf - np.sign(zf) * l1) / ((beta + np.sqrt(new)) / alpha + l2))
            bias -= 0.01 * g
    kept = np.flatnonzero(w)
    return kept, w[kept], float(bias)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 16_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    At most about ``max_texts`` labelled texts are used, chosen by a hash of ``doc_id``, so that one
    task can hold their features.  Rows without a label or an id teach nothing; if labels
    disagree, the text counts as toxic.  Without any label every score is the same.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("toxic"))
    share = min(1.0, max_texts / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column("text"))
            for first, last in text_runs(texts):
                row, found = text_features(texts, first, last)
                distinct = np.unique(row << FEATURE_BITS | found)
                cuts = np.searchsorted(distinct, np.arange(1, last - first) << FEATURE_BITS)
                packed = [x.astype("<u4").tobytes() for x in np.split(distinct & ((1 << FEATURE_BITS) - 1), cuts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), batch.column("toxic").slice(first, last - first), pa.array(packed, pa.binary())], names=["doc_id", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, y, x) for b in batches for i, y, x in zip(*(c.to_pylist() for c in b.columns)))
        found = fit_ftrl([np.frombuffer(x, dtype="<u4") for _, _, x in rows], np.array([y for _, y, _ in rows]))
        yield pa.RecordBatch.from_pylist([{"kept": found[0].astype("<i8").tobytes(), "weights": found[1].tobytes(), "bias": found[2]}])

    # The labels are bounded by max_texts, so they can go to every task that reads texts.
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id").select("doc_id", "toxic", "text")
    sample = sample.mapInArrow(features, "doc_id long, toxic double, features binary")
    model = sample.repartition(1).mapInArrow(fit, "kept binary, weights binary, bias double").collect()
    if not model:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return np.frombuffer(model[0]["kept"], dtype="<i8"), np.frombuffer(model[0]["weights"]), model[0]["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, values, bias = shared.value
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[kept] = values
        for batch in batches:
            texts, total = as_text(batch.column("text")), np.full(batch.num_rows, bias)
            for first, last in text_runs(texts):
                row, found = text_features(texts, first, last)
                known = np.flatnonzero(weights[found])
                distinct = np.unique(row[known] << FEATURE_BITS | found[known])
                np.add.at(total, first + (distinct >> FEATURE_BITS), weights[distinct & ((1 << FEATURE_BITS) - 1)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")
