"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import materialize


def _follow(frame: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    step = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    return (frame.join(step, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent"))


def _between(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every node of ``links`` (``a``, ``b``).

    Each round gives every node its smallest neighbour as parent, if that is smaller, and moves
    links and nodes to the parents' parents. A link from a node to its parent moves along and
    keeps their trees joined, until no link between two nodes is left. Rounds grow with the
    logarithm of the longest path. Links of a node to itself, nulls and repeated links change
    nothing; such nodes may be absent from the result. No links give an empty result.
    """
    rest = materialize(_between(links))
    roots = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not rest.isEmpty():
        hooked = rest.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = materialize(_follow(hooked, "parent", hooked))
        roots = _follow(roots, "root", parents)
        rest = materialize(_between(_follow(_follow(rest, "a", parents), "b", parents)))
    return materialize(roots)
