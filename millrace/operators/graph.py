"""Connected components by alternating stars.

The links of a graph are rewritten until every node points straight at the smallest id of its
component. One step links the larger neighbours of every node to its smallest neighbour, the next
links every node and its smaller neighbours to the smallest of them. Both keep components intact,
need only a minimum per node (combined before any shuffle) and one join, and settle in a number of
rounds that grows with the logarithm of the longest path. The rewritten links replace the old ones in
a reliable checkpoint each round, so lineage stays short and a lost executor costs one round at most.

A node may have a large share of all links. The links of such nodes, of which there are 200 at most, are
dealt to many tasks, and each of these gets the node's minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

# A node is heavy with more than this part of all links, and more than this many.
HEAVY_PART, HEAVY_LINKS = 100, 100


def _join_least(rows: DataFrame, least: DataFrame, node: str, other: str, heavy: list[int]) -> DataFrame:
    """``rows`` with the ``least`` neighbour of their ``node``."""
    if not heavy:
        return rows.join(least, node)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_heavy = F.col(node).isin(heavy)
    dealt = rows.withColumn("part", F.when(is_heavy, F.pmod(F.xxhash64(other), F.lit(parts))).otherwise(0).cast("int"))
    copies = F.when(is_heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(least.withColumn("part", F.explode(copies)), [node, "part"]).drop("part")


def _link_larger_neighbours(links: DataFrame, heavy: list[int]) -> DataFrame:
    both = links.union(links.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return (_join_least(both.where(F.col("other") > F.col("node")), least, "node", "other", heavy)
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _link_smaller_neighbours(links: DataFrame, heavy: list[int]) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (_join_least(links, least, "high", "low", heavy).where(F.col("low") > F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least).distinct()


def _state(links: DataFrame, count: int) -> tuple[int, int, list[int]]:
    """The number of links, a hash of them all, and the nodes with a large part of about ``count`` links."""
    # A link's hash counts at one of its ends only.
    ends = links.select(F.col("high").alias("node"), F.xxhash64("high", "low").alias("hash")).union(links.select("low", F.lit(None)))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("links"), F.bit_xor("hash").alias("hash"))
    large = F.col("links") > max(count // HEAVY_PART, HEAVY_LINKS)
    found = degrees.agg(F.sum("links"), F.bit_xor("hash"), F.collect_list(F.when(large, F.col("node")))).first()
    return (found[0] or 0) // 2, found[1], sorted(found[2])


def components_of_links(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that a link joins to another; component is its smallest id.

    ``links`` may repeat links, hold them in both directions or link a node to itself; NULL ends link
    nothing.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("high > low").distinct()
             .checkpoint(eager=True))
    count, seen, heavy = _state(links, links.count())
    while count:
        links = _link_smaller_neighbours(_link_larger_neighbours(links, heavy), heavy).checkpoint(eager=True)
        before = count, seen
        count, seen, heavy = _state(links, count)
        if (count, seen) == before:
            break
    roots = links.select("low").distinct().select("low", "low")
    return links.select("high", "low").union(roots).toDF("node", "component")


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, component)`` where component is the smallest node id of its connected component.

    ``nodes`` lists every node (one column ``node``); ``links`` holds ``(node, via)`` pairs: nodes with
    the same value are linked, NULL values link nothing.
    """
    pairs = links.select(node, via).where(F.col(via).isNotNull())
    # Linking each node to the smallest one with its value joins them all with one link per node.
    stars = pairs.join(pairs.groupBy(via).agg(F.min(node).alias("_least")), via)
    found = components_of_links(stars, node, "_least").withColumnRenamed("node", node)
    return (nodes.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
