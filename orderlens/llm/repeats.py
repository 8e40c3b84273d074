"""Remove passages that stand in an earlier document already.

Every word of the corpus begins a suffix.  Suffixes that share their first ``words`` words are a
repeat, so in the suffix tree only the nodes at that depth matter: the leaves below such a node are all
places of one passage, and its least document keeps it.  The tree is never built as a whole:

* Suffixes are parted by their first words.  A beginning that very many suffixes share is
  lengthened, up to whole passages, so each part of the tree fits in a task's memory.
* Within a part, suffixes are put in order and cut into the nodes at the wanted depth.  They are
  compared by 64-bit fingerprints of their words; the prefix that chose the part counts as well.
* A task settles what repeats among its own documents first.  Of each passage only its least
  document there goes on, so a passage that a third of all documents hold stays small.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import packed
from orderlens.llm.words import AS_IS, as_text, hash_words, row_of, sequence_hashes, text_runs

#: Words whose suffixes a task settles among themselves at once.
CHUNK_WORDS = 1 << 21

#: Words of a prefix, before it is lengthened.  One with more than this share of all suffixes is too short.
PREFIX_WORDS = (2, 4, 8)
PREFIX_SHARE = 1 / 4096
CELLS = 1 << 16

SUFFIXES = ("key", "name", "settled")
REPEATED = ("key",)


def _suffixes(batches: Iterator[pa.RecordBatch], words: int, prefixes: tuple[int, ...]) -> Iterator[dict[str, np.ndarray]]:
    """The suffixes of some documents at a time: fingerprints of ``words`` words and of each prefix."""
    held, size = [], 0
    for batch in batches:
        texts, names = as_text(batch.column("text")), batch.column("name").to_numpy()
        for first, last in text_runs(texts):
            found = hash_words(texts, first, last, letters=AS_IS)
            keys, rows = sequence_hashes(found.hashes, words), row_of(found.bounds)
            inside = rows[: len(keys)] == rows[words - 1 :]
            run = {"key": keys[inside], "name": names[first + rows[: len(keys)][inside]]}
            run |= {n: sequence_hashes(found.hashes, min(n, words))[: len(keys)][inside] for n in prefixes}
            held.append(run)
            size += len(run["key"])
            if size >= CHUNK_WORDS:
                yield {k: np.concatenate([r[k] for r in held]) for k in run}
                held, size = [], 0
    if size:
        yield {k: np.concatenate([r[k] for r in held]) for k in held[0]}


def _cells(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(48)).astype(np.int64)


def _long_prefixes(docs: DataFrame, words: int) -> tuple[int, dict[int, np.ndarray]]:
    """The number of suffixes, and for each prefix length which prefixes too many of them share.

    Prefixes are counted in ``CELLS`` cells, so the answer is as small for any corpus.  A task reports
    the cells with half the share among its own suffixes, so none is missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _suffixes(batches, words, PREFIX_WORDS):
            rows = [(0, 0, len(chunk["key"]))]
            for n in PREFIX_WORDS:
                counts = np.bincount(_cells(chunk[n]), minlength=CELLS)
                rows += [(n, int(c), int(counts[c])) for c in np.flatnonzero(counts > PREFIX_SHARE / 2 * len(chunk["key"]))]
            yield pa.RecordBatch.from_pylist([dict(zip(("length", "cell", "n"), r)) for r in rows])

    counted = docs.mapInArrow(count, "length long, cell long, n long").groupBy("length", "cell").agg(F.sum("n").alias("n")).collect()
    total, often = sum(r.n for r in counted if r.length == 0), {n: np.zeros(CELLS, bool) for n in PREFIX_WORDS}
    for row in counted:
        if row.length and row.n > total * PREFIX_SHARE / 2:
            often[row.length][row.cell] = True
    return total, often


def _repeats(key: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes also begin in a lesser document, and which of the others have to go on.

    One place is enough for each passage and document.
    """
    ordered = np.sort(key)
    shared = packed.maybe_among(key, ordered[1:][ordered[1:] == ordered[:-1]])
    repeated, open_ = np.zeros(len(key), bool), np.ones(len(key), bool)
    if not len(shared):
        return repeated, open_
    order = shared[np.argsort(key[shared], kind="stable")]
    nodes, names = key[order], name[order]
    starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    least = np.minimum.reduceat(names, starts)
    later = names > np.repeat(least, np.diff(np.append(starts, len(order))))
    again = np.concatenate([[False], (nodes[1:] == nodes[:-1]) & (names[1:] == names[:-1])])
    repeated[order], open_[order] = later & ~again, ~later & ~again
    return repeated, open_


def drop_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without repeats, ``n_words`` and ``n_removed`` for every row of ``docs``.

    A word goes if it belongs to ``words`` consecutive words of the document that also stand in a
    document with a smaller ``doc_id``; what is left is joined by single spaces.  Words are the
    runs between white space (ASCII), compared as they are.  A null text counts as empty.  Rows that repeat a
    ``doc_id`` are treated alike and never take words from each other; rows without one
    keep all words and take none.  Other columns are not used.
    """
    docs = packed.named(docs)
    total, often = _long_prefixes(docs.where("doc_id IS NOT NULL"), words)
    buckets, slots = packed.bucket_count(total), packed.bucket_count(total)
    dealt = min(buckets, packed.MOST_BUCKETS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _suffixes(batches, words, PREFIX_WORDS):
            repeated, open_ = _repeats(chunk["key"], chunk["name"])
            prefix = chunk[PREFIX_WORDS[0]]
            for shorter, longer in itertools.pairwise((*PREFIX_WORDS, "key")):
                prefix = np.where(often[shorter][_cells(prefix)], chunk[longer], prefix)
            chosen = repeated | open_
            columns = {"key": chunk["key"], "name": chunk["name"], "settled": repeated}
            # What is settled only passes through, so it is spread by document.
            bucket = np.where(repeated, packed.slot_of(chunk["name"], dealt), packed.share(prefix, dealt))
            yield packed.packed(bucket[chosen], {k: v[chosen] for k, v in columns.items()})

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in packed.unpacked(batches, SUFFIXES):
            settled = part["settled"] == 1
            repeated = settled.copy()
            if not settled.all():
                repeated[~settled] = _repeats(*(part[c][~settled] for c in ("key", "name")))[0]
            if repeated.any():
                names = part["name"][repeated]
                yield packed.packed(packed.slot_of(names, slots), {"key": packed.name_keys(names, part["key"][repeated])})

    def cut(batch: pa.RecordBatch, found: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        texts, names = as_text(batch.column("text")), batch.column("name").to_numpy()
        for first, last in text_runs(texts):
            run = hash_words(texts, first, last, letters=AS_IS)
            rows, keys = row_of(run.bounds), sequence_hashes(run.hashes, words)
            change = np.zeros(len(rows) + 1, np.int64)
            if len(found["key"]) and len(keys):
                keys = packed.name_keys(names[first + rows[: len(keys)]], keys)
                some = packed.maybe_among(keys, found["key"])
                at = np.minimum(np.searchsorted(found["key"], keys[some]), len(found["key"]) - 1)
                begins = some[(found["key"][at] == keys[some]) & (rows[some] == rows[some + words - 1])]
                change[begins] += 1
                change[begins + words] -= 1
            keep = np.cumsum(change[:-1]) == 0
            kept = [b" ".join(itertools.compress(t.encode().split(), keep[a:b].tolist())) for t, a, b in zip(texts[first:last].to_pylist(), run.bounds, run.bounds[1:])]
            n_words, left = np.diff(run.bounds), np.diff(np.append(0, np.cumsum(keep))[run.bounds])
            columns = [batch.column("doc_id")[first:last], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_words - left, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    suffixes = docs.where("doc_id IS NOT NULL").mapInArrow(split, packed.schema(SUFFIXES))
    repeated = packed.gather(suffixes, SUFFIXES, buckets).mapInArrow(subtrees, packed.schema(REPEATED))
    return packed.beside(docs, repeated, REPEATED, slots, cut, "doc_id long, text string, n_words long, n_removed long")
