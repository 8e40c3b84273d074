"""Connected components of large graphs, by repeated contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.workspace import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all ends of ``edges`` (``a``, ``b``).

    Each round every node joins its least neighbour, unless it is less itself, and the graph
    shrinks to the nodes that others joined.  "Least" goes by the number, which settles any star in
    two rounds, and by a hash in every third round, which breaks up long chains.  What is joined in
    each round is written to the shared folder, so both sides of the next join can be split when a
    node has a large share of the edges.
    """
    edges = stored(edges.where("a != b").distinct())
    labels, turn = None, 0
    while not edges.isEmpty():
        order = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 3 == 2 else (lambda c: c)
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("rank"), "b")).alias("least"))
        joined = F.when(F.col("least.rank") < order(F.col("a")), F.col("least.b")).otherwise(F.col("a"))
        joined = stored(nearest.select(F.col("a").alias("old"), joined.alias("new")))
        if labels is None:
            labels = joined.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            moved = labels.join(joined, labels["label"] == joined["old"], "left")
            labels = stored(moved.select("node", F.coalesce("new", "label").alias("label")))
        for end in ("a", "b"):
            edges = edges.join(joined, edges[end] == joined["old"]).drop(end, "old").withColumnRenamed("new", end)
        edges = stored(edges.where("a != b").distinct())
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = stored(labels.groupBy("label").agg(F.min("node").alias("component")))
    return labels.join(least, "label").select("node", "component")
