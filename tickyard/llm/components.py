"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.groups import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``component``) of every ``id`` in ``links`` (``a``, ``b``: long).

    Each round, every node moves to the neighbour (or itself) that comes first
    in a fixed random order, and links between moved nodes remain for the next
    round. Every step aggregates or joins on node ids; the number of nodes
    falls by a constant share a round, whatever order the ids come in. Links of
    a node to itself or with null ends are ignored; no links give no rows.
    """
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    moved: DataFrame | None = None
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("to")).union(links.select("b", "a"))
        first = ends.groupBy("id").agg(F.min(F.struct(F.xxhash64("to").alias("key"), F.col("to").alias("to"))).alias("first"))
        own = F.struct(F.xxhash64("id").alias("key"), F.col("id").alias("to"))
        moves = checkpointed(first.select("id", F.least("first", own)["to"].alias("to")))
        left = moves.select(F.col("id").alias("a"), F.col("to").alias("new_a"))
        right = moves.select(F.col("id").alias("b"), F.col("to").alias("new_b"))
        links = links.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = checkpointed(links.where("a <> b").distinct())
        if moved is None:
            moved = moves
        else:
            step = moves.select(F.col("id").alias("to"), F.col("to").alias("next"))
            moved = moved.join(step, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    if moved is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = moved.groupBy("to").agg(F.min("id").alias("component"))
    return moved.join(least, "to").select("id", "component")
