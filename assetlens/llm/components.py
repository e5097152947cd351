"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); ``root`` is one node of its component.

    In each pass every node moves to the smallest node within two steps down, and
    links between nodes that met disappear, until none is left. Nothing but a row
    count reaches the driver.
    """
    links = stored(links.where("a != b").distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("b"))
        step = stored(lowest.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "steps")
        onward = step.select(F.col("node").alias("to"), F.col("to").alias("further"))
        move = stored(step.join(onward, "to").select("node", F.col("further").alias("root")), "moves")
        ends = [move.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = stored(moved.where("a != b").distinct(), "links")
        moves.append(move)
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
