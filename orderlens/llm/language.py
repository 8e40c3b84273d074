"""The language of a text, by kernel ridge regression on the letter sequences it contains.

Two texts are alike by the share of letter sequences (one to three bytes) that both contain.  Texts are
compared with a few landmark texts only (the Nyström approximation of the full kernel), and
each language has its own ridge regression on these values, so a block of texts is scored with
two matrix products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import as_text, text_runs

#: Sequences of one byte have columns of their own, longer ones are hashed.
COLUMNS = 4096

LANDMARKS = 96
UNDETERMINED = "und"

#: Texts in the learned languages score 0.22 and more once they have twenty letters, texts in other scripts up to 0.11.
LEAST_SCORE = 0.15

#: Letters in lower case; every other ASCII byte becomes a space.
FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def presence(texts: pa.Array, first: int, last: int) -> np.ndarray:
    """Rows of unit length that mark the letter sequences of texts ``first`` to ``last``."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset + first : texts.offset + last + 1]
    marks = np.zeros((last - first, COLUMNS), dtype=np.float32)
    size = int(ends[-1] - ends[0])
    if size:
        data = FOLD[np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(ends[0]))]
        row = np.repeat(np.arange(last - first) * COLUMNS, np.diff(ends))
        flat = marks.reshape(-1)
        flat[row + data] = 1
        code = data
        for n in (2, 3):
            code = code[:-1] * np.uint32(257) + data[n - 1 :]
            column = 256 + (code * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(COLUMNS - 256)
            whole = row[: len(code)] == row[n - 1 :]
            flat[(row[: len(code)] + column)[whole]] = 1
        marks[:, 32] = 0
    return marks / np.maximum(np.sqrt(marks.sum(1, keepdims=True)), 1)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that keep the matrix of :func:`presence` small."""
    for first, last in text_runs(texts):
        for at in range(first, last, 256):
            yield at, min(at + 256, last)


def fit_kernel_ridge(marks: np.ndarray, languages: list[str], ridge: float = 1e-3) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, the landmarks and the weight of each landmark for each language.

    ``marks`` has the packed bits of each text's sequences.  They are unpacked a few at a time, since only
    products of the size of the landmarks are needed.
    """

    def unpacked(some: np.ndarray) -> np.ndarray:
        rows = np.unpackbits(some, axis=1).astype(np.float32)
        return rows / np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)

    classes = sorted(set(languages))
    landmarks = unpacked(marks[np.random.default_rng(0).permutation(len(marks))[:LANDMARKS]])
    target = np.array([[x == c for c in classes] for x in languages], dtype=np.float64)
    square, products = np.zeros((len(landmarks), len(landmarks))), np.zeros((len(landmarks), len(classes)))
    for first in range(0, len(marks), 512):
        kernel = (unpacked(marks[first : first + 512]) @ landmarks.T).astype(np.float64)
        square += kernel.T @ kernel
        products += kernel.T @ target[first : first + 512]
    among = (landmarks @ landmarks.T).astype(np.float64)
    weights = np.linalg.lstsq(square + ridge * len(marks) * among + 1e-6 * np.eye(len(among)), products, rcond=None)[0]
    return classes, landmarks, weights.astype(np.float32)


def train(docs: DataFrame, max_texts: int = 4_000) -> tuple[list[str], np.ndarray, np.ndarray] | None:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either teach nothing.

    At most about ``max_texts`` texts of each language are used, chosen by a hash of ``doc_id``, so that
    one task can hold them.  Without any such row there is no model.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    kept = F.lit(False)
    for lang, n in counts.items():
        kept |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_texts / n)))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column("text"))
            for first, last in blocks(texts):
                packed = [np.packbits(x > 0).tobytes() for x in presence(texts, first, last)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), batch.column("lang").slice(first, last - first), pa.array(packed, pa.binary())], names=["doc_id", "lang", "marks"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((str(i), lang, x) for b in batches for i, lang, x in zip(*(c.to_pylist() for c in b.columns)))
        if not found:
            return
        packed = np.frombuffer(b"".join(x for _, _, x in found), dtype=np.uint8).reshape(len(found), -1)
        classes, landmarks, weights = fit_kernel_ridge(packed, [lang for _, lang, _ in found])
        yield pa.RecordBatch.from_pylist([{"classes": classes, "landmarks": landmarks.tobytes(), "weights": weights.tobytes()}])

    sample = usable.where(kept).select("doc_id", "lang", "text").mapInArrow(marks, "doc_id long, lang string, marks binary")
    row = sample.repartition(1).mapInArrow(fit, "classes array<string>, landmarks binary, weights binary").first()
    if row is None:
        return None
    shape = len(row["classes"])
    return row["classes"], np.frombuffer(row["landmarks"], dtype=np.float32).reshape(-1, COLUMNS), np.frombuffer(row["weights"], dtype=np.float32).reshape(-1, shape)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray] | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    A null text, one without a letter, and any text if there is no model get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, landmarks, weights = shared.value or ([UNDETERMINED], np.zeros((1, COLUMNS), np.float32), np.zeros((1, 1), np.float32))
        for batch in batches:
            texts = as_text(batch.column("text"))
            values = np.concatenate([presence(texts, a, b) @ landmarks.T @ weights for a, b in blocks(texts)] or [np.zeros((0, len(classes)))])
            best = values.argmax(1) if len(values) else np.zeros(0, int)
            lettered = np.array(batch.column("lettered").to_pylist(), dtype=bool)
            names = [classes[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
            top = np.where(lettered, np.clip(values.max(1) if len(values) else np.zeros(0), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(top)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(predictions, "doc_id long, lang_pred string, score double")


def in_no_language(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray] | None) -> DataFrame:
    """``doc_id`` of the rows whose text has no letter or is in none of the learned languages.

    A text with one to nineteen letters is too short to tell, so it is never among them.  Without a model only texts
    without letters are.
    """
    letterless = F.col("text").isNull() | ~F.col("text").rlike(r"\p{L}")
    if model is None:
        return docs.where(letterless).select("doc_id")
    judged = docs.where(letterless | F.col("text").rlike(r"^(?:\P{L}*+\p{L}){20}"))
    return predict(judged, model).where(F.col("score") < LEAST_SCORE).select("doc_id")
