"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by the cells of a grid over their leading principal dimensions.  The grid is
as wide as the largest distance of a link, so the sequence falls into blocks of which most are
provably too distant from each other.  The sequence is also cut into a few strips, and a task joins
the blocks of two strips pair by pair.  Both sequences are halved again and again and distant intervals are
skipped.  So a block is sent once for each strip, not for each block that it is compared with.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.near_dedup import groups_of
from orderlens.sources.workspace import materialize

LEADING = 4

#: Vectors in a block, and in an interval that is compared as a whole.
BLOCK, INTERVAL = 2_048, 512

#: Strips of the sequence, and the most numbers in the vectors of one, which bounds what a task has in memory.
#: Very many vectors need more strips.
STRIPS, STRIP_NUMBERS = 16, 1 << 23

#: Vectors that the principal dimensions are taken from; these only steer what is skipped.
SAMPLE = 5_000


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def join_blocks(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``least`` or more, interval by interval."""
    reach = 2 - 2 * least + 1e-9  # of the squared distance
    low, high = left.astype(np.float32), right.astype(np.float32)
    places = left @ axes, right @ axes
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        one, two = places[0][a:b], places[1][c:d]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) > INTERVAL:
            if b - a >= d - c:
                waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
            else:
                waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
            continue
        cosine = low[a:b] @ high[c:d].T
        i, j = np.nonzero(cosine >= least - 1e-5)
        if len(i):
            unsure = np.flatnonzero(cosine[i, j] < least + 1e-5)  # single precision cannot tell
            keep = np.ones(len(i), dtype=bool)
            keep[unsure] = np.einsum("ij,ij->i", left[a + i[unsure]], right[c + j[unsure]]) >= least
            yield a + i[keep], c + j[keep]


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is the vector itself) for every row of ``vectors`` (``vec_id``, ``embedding``).
    A vector that is null, empty or zero, holds null or non-finite components, or has another
    length than most has no links, nor has a row without id.  Equal vectors are compared once and counted each.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & sound)
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    if width is None:
        return alone
    width = width["width"]
    usable = usable.where(F.size("embedding") == width)
    points = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    n = points.count()

    share = int(1_000_000 * min(1.0, SAMPLE / n))
    sample = points.where(F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) <= share).select("embedding").limit(2 * SAMPLE).collect()
    sample = _unit(np.array([r["embedding"] for r in sample] or [[1.0] * width]))
    axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(width, width))[1][:, ::-1][:, :LEADING]
    side = float(np.sqrt(2 - 2 * least + 1e-9))
    cells = int(np.ceil(1 / side)) + 1  # on each side of zero

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.floor(_unit(_matrix(batch.column("embedding"), width)) @ axes / side) + cells
                place = at @ (2.0 * cells + 1) ** np.arange(at.shape[1])[::-1]
                place += batch.column("chance").to_numpy()  # vectors of one cell can be parted anywhere
                yield pa.RecordBatch.from_arrays([batch.column("first_id"), batch.column("copies"), batch.column("embedding"), pa.array(place)], names=["first_id", "copies", "embedding", "place"])

    chance = F.pmod(F.xxhash64("first_id"), F.lit(1 << 20)) / float(1 << 20)
    placed = points.select("first_id", "copies", "embedding", chance.alias("chance")).mapInArrow(ordered, "first_id long, copies long, embedding array<double>, place double")
    placed = materialize(placed)
    blocks = -(-n // BLOCK)
    cuts = np.array(placed.approxQuantile("place", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else [])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.searchsorted(cuts, batch.column("place").to_numpy()).astype(np.int64))], names=[*batch.schema.names, "block"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "block"):
            rows = _matrix(group.column("embedding"), width)
            places = _unit(rows) @ axes
            if np.array_equal(rows, rows.astype(np.float32)):  # takes half the space
                rows = rows.astype(np.float32)
            yield pa.RecordBatch.from_pylist([{"block": group.column("block")[0].as_py(), "low": places.min(0).tolist(), "high": places.max(0).tolist(), "ids": group.column("first_id").to_numpy().tobytes(), "copies": group.column("copies").to_numpy().tobytes(), "rows": rows.tobytes()}])

    in_blocks = placed.mapInArrow(numbered, "first_id long, copies long, embedding array<double>, place double, block long")
    in_blocks = in_blocks.repartition("block").sortWithinPartitions("block", "place")
    in_blocks = materialize(in_blocks.mapInArrow(packed, "block long, low array<double>, high array<double>, ids binary, copies binary, rows binary"))

    cell = lambda x: F.floor(F.get(x, F.lit(0)) / side)
    boxes = in_blocks.select("block", "low", "high")
    left = boxes.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"), F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"))
    right = boxes.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"), F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    apart = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    distance = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x)
    pairs = left.join(right, "cell").where((F.col("a") <= F.col("b")) & (distance <= side * side)).select("a", "b").distinct()

    strip = min(-(-blocks // STRIPS), max(1, STRIP_NUMBERS // (BLOCK * width)))  # in blocks
    strips = -(-blocks // strip)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "tile"):
            left, right = divmod(group.column("tile")[0].as_py(), strips)
            numbers = group.column("block").to_pylist()
            parts = [np.frombuffer(x, dtype=np.int64) for x in group.column("ids").to_pylist()]
            copies = [np.frombuffer(x, dtype=np.int64) for x in group.column("copies").to_pylist()]
            rows = [_unit(np.frombuffer(x, f"f{len(x) // (len(p) * width)}").reshape(-1, width)) for x, p in zip(group.column("rows").to_pylist(), parts)]
            ids, begins = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            count, label = np.zeros(len(ids)), np.arange(len(ids))
            for x, y in itertools.product(range(len(numbers)), repeat=2):
                if numbers[x] > numbers[y] or (numbers[x] // strip, numbers[y] // strip) != (left, right):
                    continue
                for i, j in join_blocks(rows[x], rows[y], axes, least):
                    if x == y:
                        i, j = i[i != j], j[i != j]
                    else:
                        count[begins[y] : begins[y + 1]] += np.bincount(j, weights=copies[x][i], minlength=len(rows[y]))
                    count[begins[x] : begins[x + 1]] += np.bincount(i, weights=copies[y][j], minlength=len(rows[x]))
                    i, j = i + begins[x], j + begins[y]
                    while len(i := i[differ := label[i] != label[j]]):
                        j = j[differ]
                        label[label == label[j[0]]] = label[i[0]]
                    del differ
            found = np.flatnonzero(count)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[label[found]]), pa.array(count[found].astype(np.int64))], names=["a", "b", "n"])

    tile = F.floor(F.col("a") / strip) * strips + F.floor(F.col("b") / strip)
    sent = pairs.select(tile.alias("tile"), F.explode(F.array("a", "b")).alias("block")).distinct()
    tiles = sent.join(in_blocks.select("block", "ids", "copies", "rows"), "block").select("tile", "block", "ids", "copies", "rows")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "block")
    links = materialize(tiles.mapInArrow(linked, "a long, b long, n long"))
    counts = materialize(links.groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n")))
    groups = materialize(components(links.select("a", "b")))
    named = usable.join(points, "embedding").select("vec_id", "first_id", "copies").join(counts, F.col("first_id") == F.col("counted"), "left").join(groups, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id")
    named = named.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    fit = F.col("vec_id").isNotNull() & F.coalesce(sound & (F.size("embedding") == width), F.lit(False))
    rest = vectors.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    return named.union(rest)
