"""Near-duplicate documents by their sets of word shingles.

A set has a signature of minimum hashes, one for each coordinate.  Documents are posted under each
coordinate and value, the rarest values first: two signatures that agree on enough coordinates
must share one of the rare ones, so the frequent values, which many unrelated documents share,
are never merged.  Within a posting list collisions are counted, and documents above the match
threshold form candidate groups.  Each group is then confirmed on the full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.words import as_text, hash_words, mix, row_of, text_runs
from orderlens.sources.workspace import materialize

#: Of 32 coordinates, 16 must agree.  For two sets with a similarity of 0.8 they fail to with a
#: probability of 3 in 100,000; unrelated sets hardly ever reach 16.
COORDINATES, MATCHES = 32, 16
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

#: Longer posting lists are not merged; all their documents go to one candidate group.
LONGEST_MERGED = 4_000

#: Characters of text in a block.  One task confirms a block, or two of a group that has more.
TOGETHER_CHARS = 24_000_000

#: Ranges of hashes by which the rarity of shingles is counted.
RANGES = 1 << 18


def shingle_sets(texts: pa.Array, first: int, last: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of ``size`` words of some documents, and where each document's begin.

    A text with fewer words has the whole sequence as its only shingle, one without words none.
    """
    words = hash_words(texts, first, last)
    row, h, counts = row_of(words.bounds), words.hashes, np.diff(words.bounds)
    code = h.copy()
    for k in range(1, size):  # shorter texts keep what they have so far
        near = np.flatnonzero(row[k:] == row[:-k])
        code[near] = mix(code[near] * np.uint64(3) + h[near + k])
    place = np.arange(len(h)) - np.repeat(words.bounds[:-1], counts)
    whole = place <= np.repeat(np.maximum(counts - size, 0), counts)
    row, code = row[whole], code[whole]
    order = np.argsort(code)
    order = order[np.argsort(row[order], kind="stable")]
    row, code = row[order], code[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    row, code = row[new], code[new]
    return code, np.searchsorted(row, np.arange(last - first + 1))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature`` of every row."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column("text"))
            for first, last in text_runs(texts):
                codes, bounds = shingle_sets(texts, first, last, size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                values = np.zeros((last - first, COORDINATES), dtype=np.uint64)
                keys = np.zeros((last - first, 2), dtype=np.uint64)
                if len(full):
                    begins = bounds[:-1][full]
                    for k, factor in enumerate(FACTORS):
                        values[full, k] = np.minimum.reduceat(codes * factor, begins)
                    keys[full, 0] = np.add.reduceat(codes, begins)
                    keys[full, 1] = np.add.reduceat(mix(codes), begins)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(counts), pa.array([x.tobytes() for x in keys], pa.binary()), pa.array([x.tobytes() for x in values], pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "signature"],
                )

    return docs.mapInArrow(signed, "doc_id long, n_shingles long, set_key binary, signature binary")


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of rows that follow each other and have equal ``key``; none is split."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[0].as_py() != keys[first]:
                yield pa.concat_tables(held)
                held = []
            if last > first:
                held.append(table.slice(first, last - first))
    if held:
        yield pa.concat_tables(held)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose connected components hold all sets that agree on enough coordinates.

    ``sets`` has ``doc_id`` and ``signature``, one row for each different set.
    """

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
            keys = mix(values + FACTORS).view(np.int64)
            ids = np.repeat(batch.column("doc_id").to_numpy(), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.reshape(-1))], names=["doc_id", "key"])

    posts = sets.select("doc_id", "signature").mapInArrow(posted, "doc_id long, key long")
    shared = materialize(posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    posts = posts.join(shared, "key")
    own = W.partitionBy("doc_id")
    # Values that no other set has are the rarest, so they come first without being posted.
    room = COORDINATES - MATCHES + 1 - (COORDINATES - F.count("*").over(own))
    prefix = posts.withColumn("room", room).withColumn("rank", F.row_number().over(own.orderBy("n", "key"))).where("rank <= room")
    prefix = materialize(prefix.select("doc_id", "key", "n"))

    longest = prefix.where(F.col("n") > LONGEST_MERGED)
    leaders = materialize(longest.groupBy("key").agg(F.min("doc_id").alias("b")))
    unmerged = longest.join(leaders, "key").select(F.col("doc_id").alias("a"), "b").where("a != b")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in groups_of(batches, "key"):
            if len(group) > 1:
                ids = group.column("doc_id").to_numpy()
                values = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
                left = np.argsort(ids)
                while len(left) > 1:  # follow the matches of the first until no set is added
                    lead, reached, left = left[0], [left[0]], left[1:]
                    while reached and len(left):
                        match = (values[left] == values[reached.pop()]).sum(1) >= MATCHES
                        reached += left[match].tolist()
                        found += [(int(ids[x]), int(ids[lead])) for x in left[match]]
                        left = left[~match]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b"])

    short = prefix.where(F.col("n") <= LONGEST_MERGED).select("doc_id", "key").join(sets.select("doc_id", "signature"), "doc_id")
    return short.repartition("key").sortWithinPartitions("key").mapInArrow(merged, "a long, b long").union(unmerged)


def link_sets(codes: np.ndarray, bounds: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """A label for each set, equal for sets that links with a similarity of ``percent`` or more connect.

    ``labels`` says which sets are connected already.  A set is compared with all others in one step
    through the sets that hold each of its shingles.  Once all sets not yet compared are
    connected with each other, comparing them can add nothing.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, number = np.unique(codes, return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]
    held = np.append(0, np.cumsum(np.bincount(number)))
    common = np.add.reduceat(np.diff(held)[number], bounds[:-1]) / sizes  # high for sets like many others
    _, labels = np.unique(labels, return_inverse=True)
    waiting, begun = np.argsort(-common, kind="stable"), False
    while len(waiting):
        counts = np.bincount(labels[waiting])
        if np.count_nonzero(counts) < 2:
            break
        at = int(np.argmax(labels[waiting] != counts.argmax())) if begun else 0
        begun = True
        one, waiting = waiting[at], np.delete(waiting, at)
        own = number[bounds[one] : bounds[one + 1]]
        starts, lengths = held[own], held[own + 1] - held[own]
        places = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        both = np.bincount(holders[places], minlength=len(sizes))
        near = np.flatnonzero((100 * both >= percent * (sizes + sizes[one] - both)) & (labels != labels[one]))
        labels[np.isin(labels, labels[near])] = labels[one]
    return labels


def finer_groups(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups`` (``node``, ``component``) split so that all similar documents still are together.

    Similar sets share one of their rarest shingles, as long as all sets order them alike.  So documents are only linked
    by those, and pages that have a common frame but other text fall apart.  Rarity is counted by ranges of the hash.
    """
    texts = docs.join(groups, F.col("doc_id") == F.col("node")).select("doc_id", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RANGES, dtype=np.int64)
        for batch in batches:
            column = as_text(batch.column("text"))
            for first, last in text_runs(column):
                codes, _ = shingle_sets(column, first, last, size)
                total += np.bincount((codes % np.uint64(RANGES)).astype(np.int64), minlength=RANGES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["range", "n"])

    counts = texts.mapInArrow(counted, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(RANGES, dtype=np.int64)
    frequency[counts["range"].to_numpy()] = counts["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_text(batch.column("text"))
            for first, last in text_runs(column):
                codes, bounds = shingle_sets(column, first, last, size)
                counts, row = np.diff(bounds), row_of(bounds)
                order = np.lexsort((codes, shared.value[(codes % np.uint64(RANGES)).astype(np.int64)], row))
                needed = counts - -(-percent * counts // 100) + 1
                chosen = np.arange(len(codes)) - np.repeat(bounds[:-1], counts) < np.repeat(needed, counts)
                ids = batch.column("doc_id").to_numpy()[first:last][row[chosen]]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(codes[order][chosen].view(np.int64))], names=["doc_id", "code"])

    posts = materialize(texts.mapInArrow(rarest, "doc_id long, code long"))
    leaders = posts.groupBy("code").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    return components(posts.join(leaders, "code").select(F.col("doc_id").alias("a"), "b"))


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents with similar sets that connect all such documents of a group.

    ``groups`` has ``node`` and ``component``.  The texts of a group go to one task.  A group with more text
    than fits is first split by rare shingles.  What is still too large is dealt over blocks that have one document in
    common; what these leave apart is dealt over blocks again, and each of them is compared with each of the first.
    """

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "block"):
            if len(group) < 2:
                continue
            texts, ids = as_text(group.column("text")), group.column("doc_id").to_numpy()
            parts = [shingle_sets(texts, a, b, size) for a, b in text_runs(texts)]
            codes, sizes = np.concatenate([c for c, _ in parts]), np.concatenate([np.diff(b) for _, b in parts])
            labels = link_sets(codes, np.append(0, np.cumsum(sizes)), group.column("label").to_numpy(), percent)
            least = np.full(labels.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, labels, ids)
            linked = ids != least[labels]
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[labels][linked])], names=["a", "b"])

    def link(rows: DataFrame) -> DataFrame:
        dealt = rows.select("block", "doc_id", "label", "text").repartition("block").sortWithinPartitions("block")
        return materialize(dealt.mapInArrow(confirmed, "a long, b long"))

    def sized(groups: DataFrame) -> DataFrame:
        chars = docs.select("doc_id", F.length("text").alias("chars")).join(groups, F.col("doc_id") == F.col("node"))
        chars = chars.groupBy("component").agg(F.sum("chars").alias("chars"), F.min("doc_id").alias("first"))
        return materialize(chars.where(F.col("chars") > TOGETHER_CHARS).select("component", "first", F.ceil(F.col("chars") / TOGETHER_CHARS).alias("blocks")))

    large = sized(groups)
    if not large.isEmpty():
        finer = finer_groups(docs, groups.join(large, "component", "left_semi").select("node", "component"), size, percent)
        groups = materialize(groups.join(large, "component", "left_anti").select("node", "component").union(finer.select("node", "component")))
        large = sized(groups)
    member = docs.join(groups, docs["doc_id"] == groups["node"]).select("doc_id", "component", "text")
    if large.isEmpty():
        return link(member.withColumn("block", F.col("component")).withColumn("label", F.col("doc_id")))

    member = member.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = member.withColumn("part", F.explode(F.when(F.col("doc_id") == F.col("first"), upto("blocks")).otherwise(F.array(home))))
    links = link(dealt.withColumn("block", F.xxhash64("component", "part")).withColumn("label", F.col("doc_id")))
    found = components(links)
    rest = member.where("blocks > 1").join(found.withColumnRenamed("component", "label"), F.col("doc_id") == F.col("node"), "left")
    rest = rest.withColumn("label", F.coalesce("label", "doc_id"))
    counts = materialize(rest.groupBy("component", "label").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")))
    main = counts.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = counts.join(main, "component").where("label != main").groupBy("component", "main")
    rest = rest.join(materialize(apart.agg(F.ceil(F.sum("chars") / TOGETHER_CHARS).alias("aparts"))), "component")
    pair = lambda a, b: F.struct(a.alias("apart"), b.alias("home"))
    at_home = F.transform(upto("aparts"), lambda a: pair(a, home))
    across = F.transform(upto("blocks"), lambda b: pair(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("aparts")), b))
    dealt = rest.withColumn("part", F.explode(F.when(F.col("label") != F.col("main"), F.array_union(at_home, across)).otherwise(at_home)))
    return links.union(link(dealt.withColumn("block", F.xxhash64("component", "part.apart", "part.home"))))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of shingles have a similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is the document itself) for every row of ``docs`` (``doc_id``, ``text``).  A null text or
    one without words has no shingles and no links.  A row without id is in no component and not kept.
    Rows that repeat an id count as one document where their texts are linked.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(signatures(docs, shingle_words))
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = materialize(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")))
    groups = components(candidate_links(sets.select(F.col("first_id").alias("doc_id"), "signature")))
    found = materialize(components(confirmed_links(docs, groups, shingle_words, percent)))
    named = signed.drop("signature").join(sets.select("set_key", "first_id"), "set_key", "left").join(found, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))
