"""Connected components of large graphs held as edge tables.

Edges are rewired towards each node's smallest neighbour, alternating between
larger neighbours ("large star") and smaller ones ("small star"), until every
component is one star around its smallest node. The number of passes grows
with the logarithm of the longest chain. Each pass is a map-side combined
minimum per node and a join that adaptive execution splits when a node is hot;
no task ever holds all neighbours of a node. Passes are cut with reliable
checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_dir


def _rewire(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each ``(node, other)`` by ``(other, smallest neighbour of node)``."""
    return (edges.join(smallest, "node")
            .select(F.greatest("other", "low").alias("a"), F.least("other", "low").alias("b"))
            .where("a != b").distinct())


def _state(stars: DataFrame) -> tuple:
    """Count and hash sum of an edge table: equal when a pass changed nothing."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every node with an edge to another node.

    ``component`` is the smallest id that can be reached. Edges may repeat, run
    either way or join a node to itself (such edges, and edges with a NULL end,
    add nothing). The ids may have any type that Spark can order.
    """
    shared_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & F.expr("a != b"))
             .distinct().checkpoint())
    seen = _state(stars)
    while True:
        both = (stars.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                               F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
                             .alias("e")).select("e.*"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        large = _rewire(both.where("other > node"), lowest)
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = _rewire(large.select(F.col("a").alias("node"), F.col("b").alias("other")), low)
        stars = small.unionByName(low.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        state = _state(stars)
        if state == seen:
            break
        seen = state
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def link_components(records: DataFrame, id_col: str, attr_cols: list[str]) -> DataFrame:
    """``(id, group_id, group_size)`` for every record; group_id = smallest id in the group.

    Records are linked when they share a non-NULL value of one attribute. Each
    value links its records to the smallest of them, so a popular value adds
    one edge per record.
    """
    edges = None
    for attr in attr_cols:
        part = records.where(F.col(attr).isNotNull()).select(F.col(id_col).alias("id"), F.col(attr).alias("value"))
        heads = part.groupBy("value").agg(F.min("id").alias("head"))
        part = part.join(heads, "value").where("id != head").select("id", "head")
        edges = part if edges is None else edges.unionByName(part)
    groups = connected_components(edges, "id", "head").withColumnRenamed("component", "group_id")
    ids = records.select(F.col(id_col).alias("id")).distinct()
    labels = ids.join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("id").alias(id_col), "group_id", "group_size")
