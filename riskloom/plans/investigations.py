"""From the members of a ring to the flagged user nearest to each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.operators.links import attribute_uses
from riskloom.operators.skew import salted_join
from riskloom.plans.rings import ring_members
from riskloom.session import checkpoint_dir


def trace_to_flagged(transactions: DataFrame, flagged_users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The shortest chain of shared devices and addresses from each ring member to a flagged user.

    One row per member of each ring with a user in ``flagged_users``
    (``user_id``): ``ring_id, user_id, hops, flagged_user_id, next_user_id,
    kind, value``.  ``next_user_id`` is the first step of the chain and ``value``
    what the two share; of equal chains the one with the smallest flagged user,
    next user, kind and value counts.

    The search starts at all flagged users at once and takes one link a round.
    Each value hands on only its best user, so a value with many users costs one
    row per user, and it is looked at once.
    """
    checkpoint_dir(transactions.sparkSession)
    uses = attribute_uses(transactions).select("kind", "value", "user_id").checkpoint()
    none = F.lit(None)
    found = flagged_users.select("user_id").distinct().select(
        "user_id", F.lit(0).alias("hops"), F.col("user_id").alias("flagged_user_id"), none.cast("long").alias("next_user_id"),
        none.cast("string").alias("kind"), none.cast("string").alias("value")).checkpoint()
    last, open_uses, hops = found, uses, 0
    while not last.isEmpty():
        hops += 1
        reached = open_uses.join(last.select("user_id", "flagged_user_id"), "user_id").groupBy("kind", "value").agg(
            F.min(F.struct("flagged_user_id", "user_id")).alias("best")).checkpoint()
        fresh = salted_join(open_uses, reached, ["kind", "value"], salts=cfg.salt_buckets, salt_cols=["user_id"])
        fresh = fresh.join(found.select("user_id"), "user_id", "left_anti")
        way = F.struct("best.flagged_user_id", F.col("best.user_id").alias("next_user_id"), "kind", "value")
        last = fresh.groupBy("user_id").agg(F.min(way).alias("way")).select("user_id", F.lit(hops).alias("hops"), "way.*").checkpoint()
        found = found.unionByName(last)
        open_uses = open_uses.join(reached.select("kind", "value"), ["kind", "value"], "left_anti")
    return found.join(ring_members(transactions, None, cfg).select("user_id", "ring_id"), "user_id").select(
        "ring_id", "user_id", "hops", "flagged_user_id", "next_user_id", "kind", "value")
