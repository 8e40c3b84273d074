"""Ranked search of whole texts for many queries at once.

Only the terms of the queries matter, so each document is reduced to their counts in one pass.
Tasks then put some thousand documents at a time in a trie (an FP-tree): the terms of a document, most
frequent first, are its path, so documents with the same frequent terms lie below the same nodes.
A node knows how often each term occurs at most in a document below it, and their least length
factor.  That bounds all scores below the node, and a depth-first search skips what can't
reach the best found so far.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.packed import maybe_among
from orderlens.llm.words import ALPHANUMERIC, as_text, hash_words, row_of, text_runs
from orderlens.sources.workspace import materialize

#: Queries answered together; more are answered in turns, so what tasks are sent stays small.
QUERIES_AT_ONCE = 1000
QUERY_CHARS = 4_000_000

#: Counts in the table of one trie, which bounds its documents, and documents of a leaf.
TRIE_CELLS = 1 << 23
LEAF = 32

VECTORS = {"doc": "<i8", "n": "<i8", "terms": "<i4", "term": "<i4", "tf": "<i4"}


def _queries(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The queries, some at a time."""
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).distinct().toLocalIterator():
        held.append(tuple(row))
        size += len(row[1])
        if len(held) == QUERIES_AT_ONCE or size > QUERY_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """How often each document has each term of ``vocabulary``, some documents to a row, with the number
    of documents that have any term at all and of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = as_text(batch.column("text")), batch.column("doc_id")
            for first, last in text_runs(texts):
                words = hash_words(texts, first, last, ALPHANUMERIC)
                lengths = np.diff(words.bounds)
                some = maybe_among(words.hashes, vocabulary)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes[some]), max(len(vocabulary) - 1, 0))
                found = vocabulary[at] == words.hashes[some] if len(vocabulary) else np.zeros(0, bool)
                pairs, tf = np.unique(row_of(words.bounds)[some[found]] * max(len(vocabulary), 1) + at[found], return_counts=True)
                rows, term = np.divmod(pairs, max(len(vocabulary), 1))
                terms = np.bincount(rows, minlength=len(lengths))
                # A row without an id counts, but cannot be returned.
                named = ids[first:last].is_valid().to_numpy(zero_copy_only=False)
                kept = named & (terms > 0)
                of_kept = kept[rows]
                arrays = (ids[first:last].fill_null(0).to_numpy()[kept], lengths[kept], terms[kept], term[of_kept], tf[of_kept])
                held = {name: [np.ascontiguousarray(a, dtype=kind).tobytes()] for (name, kind), a in zip(VECTORS.items(), arrays)}
                df = np.bincount(term, minlength=len(vocabulary)).astype("<i4").tobytes()
                yield pa.RecordBatch.from_pydict({"documents": [int((lengths > 0).sum())], "words": [int(lengths.sum())], "df": [df], **held})

    schema = "documents long, words long, df binary, " + ", ".join(f"{name} binary" for name in VECTORS)
    return materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema))


def _document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term is."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for df in batch.column("df").to_pylist():
                total += np.frombuffer(df, "<i4")
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.flatnonzero(total)), "df": pa.array(total[total > 0])})

    df = np.zeros(size, np.int64)
    for row in vectors.select("df").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row.term] = row.df
    return df


class Trie:
    """Some documents, in the order of their paths.

    ``counts`` has a row for each document and a column for each term, most frequent term first.
    Node ``k`` covers the documents from ``first[k]`` to ``last[k]``; its children come after it.
    """

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
        absent = np.packbits(counts == 0, axis=1)
        order = np.argsort(absent.view(f"V{absent.shape[1]}").ravel(), kind="stable")
        self.docs, self.lengths, self.counts = docs[order], lengths[order], counts[order]
        rows, self.terms = np.nonzero(self.counts)
        self.begin = np.searchsorted(rows, np.arange(len(docs) + 1))
        self.nodes: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        todo = [(0, len(docs), 0, -1)]
        while todo:
            first, last, depth, parent = todo.pop()
            if parent >= 0:
                self.children[parent].append(len(self.nodes))
            here = len(self.nodes)
            self.nodes.append((first, last))
            self.children.append([])
            todo += [(a, b, d, here) for a, b, d in self._parts(first, last, depth)]
        self.most = np.stack([self.counts[a:b].max(axis=0) for a, b in self.nodes])
        self.shortest = np.array([self.lengths[a:b].min() for a, b in self.nodes])

    def _parts(self, first: int, last: int, depth: int) -> list[tuple[int, int, int]]:
        """The children of a node whose documents share ``depth`` terms; small neighbours are one leaf."""
        while last - first > LEAF:
            at = self.begin[first:last] + depth
            following = np.where(at < self.begin[first + 1 : last + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            cuts = np.flatnonzero(np.diff(following)) + first + 1
            if len(cuts):
                parts = []
                for a, b in itertools.pairwise([first, *cuts.tolist(), last]):
                    if parts and b - parts[-1][0] <= LEAF:
                        parts[-1] = (parts[-1][0], b, depth)
                    else:
                        parts.append((a, b, depth + 1))
                return parts if len(parts) > 1 else []
            if following[0] < 0:
                break  # all documents end here
            depth += 1
        return []

    @staticmethod
    def scores(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return (weights * (1_000_000_000 * counts // np.maximum(1000 * counts + 20 * lengths[:, None], 1))).sum(axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and documents, best first), bettered by the documents of this trie."""
        bounds, todo = self.scores(weights, self.most[:, terms], self.shortest), [0]
        while todo:
            node = todo.pop()
            if bounds[node] < (best[0][-1] if len(best[0]) == top else 1):
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, last = self.nodes[node]
            found = self.scores(weights, self.counts[first:last, terms], self.lengths[first:last])
            scores, docs = np.concatenate([best[0], found[found > 0]]), np.concatenate([best[1], self.docs[first:last][found > 0]])
            order = np.lexsort((docs, -scores))[:top]
            best = scores[order], docs[order]
        return best


def _answer(docs: DataFrame, queries: list[tuple[int | None, str]], top: int) -> DataFrame:
    texts = as_text(pa.array([text for _, text in queries], pa.string()))
    words = [np.unique(hash_words(texts, k, k + 1, ALPHANUMERIC).hashes) for k in range(len(queries))]
    vocabulary = np.unique(np.concatenate(words))
    vectors = _vectors(docs, vocabulary)
    n_docs, n_words = vectors.agg(F.sum("documents"), F.sum("words")).first()
    df = _document_counts(vectors, len(vocabulary))
    weight = np.floor(1000 * np.log((2 * (n_docs or 0) + 2) / (2 * df + 1))).astype(np.int64)
    column = np.empty(len(df), np.int64)
    column[np.argsort(-df, kind="stable")] = np.arange(len(df))
    wanted = [(column[at], weight[at]) for at in (np.searchsorted(vocabulary, w) for w in words)]
    most = max(1, TRIE_CELLS // max(1, len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n, terms, term, tf = (np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in VECTORS.items())
                ends = np.concatenate([[0], np.cumsum(terms)])
                for first in range(0, len(ids), most):
                    last = min(first + most, len(ids))
                    counts = np.zeros((last - first, len(column)), np.int32)
                    part = slice(ends[first], ends[last])
                    counts[np.repeat(np.arange(last - first), terms[first:last]), column[term[part]]] = tf[part]
                    trie = Trie(ids[first:last], 50 + 50 * n[first:last] * n_docs // n_words, counts)
                    best = [trie.search(*q, b, top) for q, b in zip(wanted, best)]
        found = [(k, int(d), int(s)) for k, (scores, ids) in enumerate(best) for s, d in zip(scores, ids)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["query", "doc_id", "score"])

    found = vectors.mapInArrow(search, "query long, doc_id long, score long").withColumn("part", F.spark_partition_id() % 64)
    for keys in (["query", "part"], ["query"]):  # no task ranks what all tasks found
        rank = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    item = F.element_at(F.lit([i if i is not None else -1 for i, _ in queries]), (F.col("query") + 1).cast("int"))
    unnamed = [k for k, (i, _) in enumerate(queries) if i is None]
    return found.select(F.when(~F.col("query").isin(unnamed), item).alias("item_id"), "rank", "doc_id", "score")


def best_matches(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` rows of ``docs`` for the ``text`` of each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased (A-Z).  A term counts more
    the fewer documents have it, and less with each repeat; long documents count less.  Only scores above 0 are returned,
    equal ones by ``doc_id``.  All arithmetic but the terms' weights is in integers.  Null texts are empty, and
    repeated ``items`` are answered once.  Rows of ``docs`` that repeat are ranked each; rows without ``doc_id``
    count in the statistics but are not returned.  Other columns are not used.
    """
    answers = [_answer(docs, queries, top) for queries in _queries(items)]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
