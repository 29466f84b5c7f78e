"""Ring size as of each arrival, up to a cap.

A payment's ring score depends on the size of its user's ring at the moment
it arrived, counting the links that payment creates.  Recomputing components
for every payment does not scale, and final rings would leak links from the
future.  The score saturates at ``cap`` members, so it is enough to know when
each user's ring first reached 2, 3, ..., ``cap`` members.

Star edges carry the position from which they exist.  The moment a member
``m`` joins ``u``'s ring is the smallest, over paths from ``u`` to ``m``, of
the latest edge position on the path.  Any connected graph of ``cap`` or more
nodes has at least ``cap`` nodes within ``cap - 1`` hops of each node, so it
is enough to know, per user, the ``cap - 1`` earliest members within
``cap - 1`` hops.  Path doubling gets there in ``1 + ceil(log2(cap - 1))``
rounds: compose each user's list with its members' lists, stamp each result
with the later of the two positions, keep the earliest per member and the
``cap - 1`` earliest members.  Keeping only the earliest entries is safe: a
member that dropped someone already holds ``cap - 1`` others (itself counted)
that arrived no later.

Each round is a join of bounded lists, a grouped minimum and a salted top-k;
the hub of a busy attribute value never has to hold all of its neighbours in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.skew import salted_join
from riskloom.session import stored


def _top_k(entries: DataFrame, k: int, salts: int) -> DataFrame:
    """Keep the ``k`` earliest members per user (ties by member id), in two balanced steps."""
    order = [F.col("t"), F.col("member")]
    salted = entries.withColumn("_s", F.pmod(F.xxhash64("member"), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("user", "_s").orderBy(*order)))
    first = first.where(F.col("_r") <= k).drop("_r", "_s")
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy("user").orderBy(*order)))
    return second.where(F.col("_r") <= k).drop("_r")


def ring_thresholds(edges: DataFrame, cap: int, salts: int = 16) -> DataFrame:
    """Per linked user, the sorted positions at which the ring reached 2, 3, ..., ``cap`` members.

    ``edges``: star edges ``src, dst, t`` in both directions (see
    :func:`riskloom.operators.links.star_edges`).  Returns ``user_id,
    thresholds`` where ``thresholds[i]`` is the position at which the ring
    first held ``i + 2`` members; the array is shorter when the ring never
    grows that far.
    """
    return thresholds_of(earliest_members(edges, cap, salts))


def thresholds_of(members: DataFrame) -> DataFrame:
    """The thresholds of each user from the entries of :func:`earliest_members`."""
    return members.groupBy(F.col("user").alias("user_id")).agg(F.array_sort(F.collect_list("t")).alias("thresholds"))


def earliest_members(edges: DataFrame, cap: int, salts: int = 16) -> DataFrame:
    """``user, member, t``: the ``cap - 1`` earliest other members of each user's ring and when they joined it.

    The first round keeps each user's ``cap - 1`` earliest neighbours; each
    later round composes every user's list with the lists of its members,
    doubling the hops covered (1, 2, 4, ...) until ``cap - 1`` hops are
    reached.  Lists hold at most ``cap - 1`` entries, so every join is
    bounded per user; members shared by many users (the hub of a busy
    address) go through a salted join.
    """
    k = cap - 1
    direct = edges.select(F.col("src").alias("user"), F.col("dst").alias("member"), "t")
    entries = _top_k(direct, k, salts)
    hops = 1
    while hops < k:
        entries = stored(entries, "ring_growth")
        theirs = entries.select(F.col("user").alias("member"), F.col("member").alias("next"),
                                F.col("t").alias("t2"))
        composed = salted_join(entries, theirs, ["member"], salts=salts, salt_cols=["user"])
        composed = composed.where(F.col("next") != F.col("user")).select(
            "user", F.col("next").alias("member"), F.greatest("t", "t2").alias("t"))
        merged = composed.unionByName(entries).groupBy("user", "member").agg(F.min("t").alias("t"))
        entries = _top_k(merged, k, salts)
        hops *= 2
    return entries


def ring_size_at(thresholds, pos, cap: int):
    """Ring size (capped) at arrival position ``pos`` given a user's ``thresholds`` array."""
    reached = F.when(thresholds.isNull(), F.lit(0)).otherwise(F.size(F.filter(thresholds, lambda x: x <= pos)))
    return F.least(F.lit(cap), F.lit(1) + reached).cast("int")
