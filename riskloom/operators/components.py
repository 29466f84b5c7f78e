"""Connected components by alternating large-star and small-star rounds.

The algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), written with joins and grouped minimums.  Edges are kept
as (child, parent) pairs with ``parent < child``.  A large-star round connects
every larger neighbour of a node to the node's smallest neighbour; a
small-star round connects a node and its smaller neighbours to the smallest of
them.  Both keep connectivity, and after O(log n) rounds every component is a
star around its smallest node.

Each round ends with ``checkpoint()`` in the shared checkpoint folder, so the
lineage stays one round deep and a lost executor only repeats one round.  The
loop stops when the edges form stars (every child has exactly one parent and
no parent has a parent), which proves convergence; only that yes/no answer
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import salted_join
from riskloom.session import checkpoint_dir


def _orient(edges: DataFrame) -> DataFrame:
    """(child, parent) with parent < child, self loops dropped, each pair once."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
            .distinct())


def _large_star(pairs: DataFrame, salts: int) -> DataFrame:
    sym = pairs.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        pairs.select(F.col("parent").alias("u"), F.col("child").alias("v")))
    smallest = sym.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    joined = salted_join(sym, smallest, ["u"], salts=salts, salt_cols=["v"])
    return (joined.where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("child"), F.col("m").alias("parent"))
            .distinct())


def _small_star(pairs: DataFrame, salts: int) -> DataFrame:
    smallest = pairs.groupBy("child").agg(F.min("parent").alias("m"))
    joined = salted_join(pairs, smallest, ["child"], salts=salts, salt_cols=["parent"])
    neighbours = joined.where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent"))
    centre = smallest.select("child", F.col("m").alias("parent"))
    return neighbours.unionByName(centre).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    many_parents = pairs.groupBy("child").count().where(F.col("count") > 1).select(F.col("child").alias("node"))
    # distinct parents: a hub with many children is looked up once
    parents = pairs.select(F.col("parent").alias("node")).distinct()
    chained = parents.join(pairs.select(F.col("child").alias("node")), "node", "left_semi")
    return many_parents.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, salts: int = 16) -> DataFrame:
    """Label every node of ``edges`` (columns ``src, dst``) with the smallest node of its component.

    Returns ``user_id, component``; nodes without edges are absent.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = _orient(edges).checkpoint()
    while not _is_star_forest(pairs):
        pairs = _small_star(_large_star(pairs, salts), salts).checkpoint()
    members = pairs.select(F.col("child").alias("user_id"), F.col("parent").alias("component"))
    roots = pairs.select(F.col("parent").alias("user_id"), F.col("parent").alias("component")).distinct()
    return members.unionByName(roots)
