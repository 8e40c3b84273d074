"""Token counts of the sections of documents.

Counting each section alone gives other tokens than the whole document has.  Here a document
is encoded once, and its tokens go to sections by the characters that they cover.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tokenizing import encoder
from orderlens.llm.words import as_text, text_runs


def line_starts(text: str) -> list[int]:
    """Where the lines of a text begin; a line feed ends its line."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def attribute(spans: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of those reach into another section.

    ``spans`` has the character span of each token, ``starts`` where sections begin.  A token
    over several sections goes to the one that holds most of its characters, to the earliest
    of these if there are more.
    """
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.maximum(first, np.searchsorted(starts, spans[:, 1] - 1, side="right") - 1)
    owner, crossing = first.copy(), np.flatnonzero(last > first)
    for k in crossing.tolist():
        edges = np.clip(np.append(starts[first[k] : last[k] + 1], spans[k, 1]), *spans[k])
        owner[k] = first[k] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[crossing], minlength=len(starts))


def section_token_counts(docs: DataFrame, tokenizer: str, sections: Callable[[str], list[int]] = line_starts) -> DataFrame:
    """One row for each section of every ``text``: ``doc_id``, ``section`` (from 0), ``start`` and
    ``n_chars`` in characters, ``n_tokens``, and ``n_crossing`` for those of its tokens that reach
    into another section.  The counts of a document add up to its tokens.

    ``sections`` returns the ascending character positions where sections begin, 0 first.  A
    null or empty text has one section without tokens.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, spans=True)
        for batch in batches:
            column, names = as_text(batch.column("text")), batch.column("doc_id").to_pylist()
            for begin, end in text_runs(column):
                found = []
                for name, text in zip(names[begin:end], column[begin:end].to_pylist()):
                    starts = np.array(sections(text), dtype=np.int64)
                    tokens, crossing = attribute(encode.token_spans(text), starts)
                    found.append((np.full(len(starts), -1 if name is None else name), np.full(len(starts), name is None), np.arange(len(starts)), starts, np.diff(np.append(starts, len(text))), tokens, crossing))
                ids, unnamed, *rest = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64), mask=unnamed), *map(pa.array, rest)], names=["doc_id", "section", "start", "n_chars", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, "doc_id long, section long, start long, n_chars long, n_tokens long, n_crossing long")
