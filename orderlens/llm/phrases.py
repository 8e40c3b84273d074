"""Phrases whose words stand together more often than their parts suggest.

Every sequence of up to three words gets a Rabin-Karp fingerprint from prefix polynomials.  Tasks
count the fingerprints of their own documents, a shuffle adds the counts up, and each keeps
two documents that hold it.  Only frequent fingerprints are turned back into text, in those
documents; if the two texts differ, the fingerprint has collided, and all is counted again
with other fingerprints.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm import packed
from orderlens.llm.words import NOT_SPACE, as_text, hash_words, mix, row_of, sequence_hashes, text_runs
from orderlens.sources.workspace import materialize

#: Words of the longest phrase.
LONGEST = 3

#: Words that a task counts at once.
CHUNK_WORDS = 1 << 20

#: Marks and line ends, which no phrase crosses.
ENDS = np.zeros(256, dtype=bool)
ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
WORD_BYTES = NOT_SPACE & ~ENDS
_WORD = re.compile(rb"[^\t-\r .,;:!?]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

COUNTS = ("key", "name", "n")
FREQUENT = ("key", "fingerprint", "n")


def _sequences(batch: pa.RecordBatch, seed: int) -> Iterator[tuple]:
    """For some documents at a time: their first row in the batch, their bytes and where each ends, their words,
    and for each length the places where such a sequence begins, with its document and fingerprint.

    Fingerprints of different languages or lengths never mean the same.
    """
    texts, langs = as_text(batch.column("text")), batch.column("lang_key").to_numpy().view(np.uint64)
    for first, last in text_runs(texts):
        run = hash_words(texts, first, last, WORD_BYTES)
        rows = row_of(run.bounds)
        if not len(rows):
            continue
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset + first : texts.offset + last + 1]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=int(ends[-1] - ends[0]), offset=int(ends[0]))
        breaks = np.searchsorted(np.flatnonzero(ENDS[data]), run.starts)
        piece = breaks + rows  # changes where a mark or a document ends
        lengths = []
        for n in range(1, LONGEST + 1):
            keys = sequence_hashes(run.hashes, n)
            begins = np.flatnonzero(piece[: len(keys)] == piece[n - 1 :])
            docs = rows[begins]
            lengths.append((n, begins, docs, mix(keys[begins] ^ mix(langs[first + docs] + np.uint64(8 * seed + n)))))
        yield first, data, (ends[1:] - ends[0]).tolist(), run, lengths


def _in_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all keys that occur more than once, in key order, and where each key begins there."""
    ordered = np.sort(keys)
    shared = packed.maybe_among(keys, ordered[1:][ordered[1:] == ordered[:-1]])
    order = shared[np.argsort(keys[shared])]
    found = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(order)])


def _counted(docs: DataFrame, least: int, seed: int) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of every sequence with ``n >= least``, and a row of size 0
    with the number of words for each language.  ``others`` is the same text unless fingerprints collided."""
    entries = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, slots = packed.bucket_count(entries // 3), packed.bucket_count(entries // 8)
    dealt = min(buckets, packed.MOST_BUCKETS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(size: int) -> pa.RecordBatch:
            keys, names = (np.concatenate(x) for x in zip(*held.pop(size)))
            order, starts = _in_groups(keys)
            n = np.ones(len(keys), np.int32)
            if len(order):  # the first place of each key stands for all
                n[order] = 0
                n[np.minimum.reduceat(order, starts)] = np.diff(np.append(starts, len(order)))
            chosen = n > 0
            keys = keys[chosen]
            return packed.packed(packed.share(keys, dealt), {"key": keys, "name": names[chosen], "n": n[chosen]})

        held, words = {}, 0  # each length is counted by itself, which takes a third of the memory
        for batch in batches:
            names = batch.column("name").to_numpy()
            for first, _, _, run, lengths in _sequences(batch, seed):
                for size, _, rows, keys in lengths:
                    held.setdefault(size, []).append((keys, names[first + rows]))
                words += len(run.hashes)
                if words >= CHUNK_WORDS:
                    yield from map(result, list(held))
                    words = 0
        yield from map(result, list(held))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in packed.unpacked(batches, COUNTS):
            keys, names, n = (part[c] for c in COUNTS)
            order, starts = _in_groups(keys)
            alone = n >= least
            alone[order] = False
            found = [(keys[alone], names[alone], n[alone])]
            if len(order):
                total = np.add.reduceat(n[order], starts)
                often = total >= least
                for end in (np.minimum, np.maximum):
                    found.append((keys[order[starts]][often], end.reduceat(names[order], starts)[often], total[often]))
            keys, names, n = (np.concatenate(c) for c in zip(*found))
            if len(keys):
                own = {"key": packed.name_keys(names, keys), "fingerprint": keys.view(np.int64), "n": n}
                yield packed.packed(packed.slot_of(names, slots), own)

    def read(batch: pa.RecordBatch, found: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        names, langs = batch.column("name").to_numpy(), batch.column("lang").to_pylist()
        for first, data, ends, run, lengths in _sequences(batch, seed):
            rows = [(langs[first + k], 0, None, None, int(n)) for k, n in enumerate(np.diff(run.bounds)) if n]
            for size, begins, docs, keys in lengths if len(found["key"]) else []:
                own = packed.name_keys(names[first + docs], keys)
                some = packed.maybe_among(own, found["key"])
                at = np.minimum(np.searchsorted(found["key"], own[some]), len(found["key"]) - 1)
                same = found["key"][at] == own[some]
                _, once = np.unique(at[same], return_index=True)
                at, some = at[same][once], some[same][once]
                starts = run.starts[begins[some]].tolist()
                for doc, start, key, n in zip(docs[some].tolist(), starts, found["fingerprint"][at].tolist(), found["n"][at].tolist()):
                    words = _WORD.finditer(data, start, ends[doc])
                    text = b" ".join([next(words)[0] for _ in range(size)]).translate(_LOWER)
                    rows.append((langs[first + doc], size, text.decode(), key, n))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64()))], names=["lang", "size", "phrase", "key", "n"])

    counts = packed.gather(docs.mapInArrow(count, packed.schema(COUNTS)), COUNTS, buckets)
    wanted = counts.mapInArrow(frequent, packed.schema(FREQUENT))
    texts = packed.beside(docs, wanted, FREQUENT, slots, read, "lang string, size int, phrase string, key long, n long")
    total = F.when(F.col("size") == 0, F.sum("n")).otherwise(F.max("n")).alias("n")
    return texts.groupBy("lang", "size", "key").agg(F.min("phrase").alias("phrase"), F.max("phrase").alias("other"), total)


def frequent_sequences(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``size`` (in words), ``phrase`` and ``n`` of all sequences of up to ``LONGEST`` words that occur ``least``
    times or more in a language, and one row of size 0 with the number of words of each language."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = packed.named(docs.select("doc_id", "text", lang.alias("lang")), "lang").withColumn("lang_key", F.xxhash64("lang"))
    for seed in range(8):
        found = materialize(_counted(docs, least, seed))
        if found.where("phrase != other").isEmpty():
            return found.drop("key", "other")
    raise RuntimeError("fingerprints of different phrases collide under every seed")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two and three words of each ``lang`` by how closely their words belong together.

    Texts are lower-cased (A-Z) and cut at marks and line ends; words are what spaces and tabs
    part.  A phrase that occurs ``a >= least`` times is cut in two where that explains it best: ``l`` and
    ``r`` are the counts of the parts, ``score`` is a million times ``a * a / (l * r)``, rounded down.
    Phrases inside a longer one with ``covered_percent`` of their occurrences are left out.  ``n`` is the number of
    words of the language.  A null text is empty, a null language is ``und``; every
    repeated row counts.  Columns other than ``doc_id``, ``text`` and ``lang`` are not used.
    """
    found = frequent_sequences(docs, least)
    phrases = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cut = phrases.select("*", cuts.alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k) AS left"), F.expr("substring_index(phrase, ' ', k - size) AS right")
    )
    part = found.where(f"size BETWEEN 1 AND {LONGEST - 1}")
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(part.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Counts of up to 18 digits: their squares, times a million, fit a decimal of 38 digits for any real corpus.
    score = F.expr("(CAST(a AS DECIMAL(18,0)) * CAST(a AS DECIMAL(18,0)) * 1000000) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cut.withColumn("score", score).groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ends = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    longer = phrases.where("size > 2").select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered_percent} * a"))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = found.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
