"""Rings: groups of users linked by shared devices or network addresses.

A ring is a connected component of two or more users in the graph whose
edges join users that paid from the same device or address (optionally also
users whose cards end in the same four digits).  Components come from star
edges (linear in the number of (value, user) pairs) and large-star /
small-star rounds; per-ring totals are grouped sums, combined map-side, and
are handed back to members through a salted join so a ring holding a large
share of all users does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.functions.scoring import ring_score
from riskloom.operators.components import connected_components
from riskloom.operators.features import position
from riskloom.operators.growth import ring_size_at, ring_thresholds
from riskloom.operators.joining_links import joining_links
from riskloom.operators.links import attribute_uses, card_uses, shared_values, star_edges, users_within_reach
from riskloom.operators.pairs import pairs_within
from riskloom.operators.skew import salted_join
from riskloom.schemas import MONEY_SUM
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import ledger


def user_components(transactions: DataFrame, cards: DataFrame | None = None,
                    cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """``user_id, component``: smallest user id reachable through links; unlinked users absent."""
    uses = attribute_uses(transactions)
    if cards is not None:
        uses = uses.unionByName(card_uses(cards))
    edges = star_edges(uses, cfg.salt_buckets).select("src", "dst")
    return connected_components(edges, salts=cfg.salt_buckets)


def ring_members(transactions: DataFrame, cards: DataFrame | None = None,
                 cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ring member: ``ring_id, user_id, ring_size, ring_volume`` (unordered)."""
    comps = user_components(transactions, cards, cfg)
    spend = ledger(transactions).groupBy("user_id").agg(F.sum("amount").alias("spend"))
    members = comps.join(spend, "user_id", "left").withColumn("spend", F.coalesce("spend", F.lit(0)))
    rings = members.groupBy("component").agg(
        F.count(F.lit(1)).cast("int").alias("ring_size"),
        F.sum("spend").cast(MONEY_SUM).alias("ring_volume"))
    tagged = salted_join(members.select("user_id", "component"), rings, ["component"],
                         salts=cfg.salt_buckets, salt_cols=["user_id"])
    return tagged.where(F.col("ring_size") >= 2).select(
        F.concat(F.lit("ring_"), F.col("component").cast("string")).alias("ring_id"),
        "user_id", "ring_size", "ring_volume")


def detect_rings(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every ring member with its ring's size and total spend, sorted by ring id text, then user."""
    return ring_members(transactions, None, cfg).orderBy("ring_id", "user_id")


def rings_with_card_links(transactions: DataFrame, cards: DataFrame,
                          cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rings where users whose cards end in the same four digits are linked too."""
    return ring_members(transactions, cards, cfg).orderBy("ring_id", "user_id")


def user_ring(transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every account with its ring, or nulls when it belongs to none."""
    return _with_ring(users.select(F.col("id").alias("user_id")).distinct(), ring_members(transactions, None, cfg))


def rings_of_users(transactions: DataFrame, user_ids: list[int], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each of ``user_ids`` with its ring; unknown and unlinked ones get a row of nulls.

    Only the rings of these users are built: see :func:`users_within_reach`.
    """
    asked = transactions.sparkSession.createDataFrame([(u,) for u in user_ids], "user_id long").distinct()
    reached = users_within_reach(transactions, asked)
    return _with_ring(asked, ring_members(transactions.join(reached, "user_id", "left_semi"), None, cfg))


def _with_ring(accounts: DataFrame, members: DataFrame) -> DataFrame:
    return accounts.join(members, "user_id", "left").select("user_id", "ring_id", "ring_size", "ring_volume")


def ring_growth_by_attribute(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The payments whose device or address joined two groups of users, with the ring they are in now.

    One row per payment and kind of value: ``ring_id, kind, value,
    transaction_id, created_at, seq, user_id, linked_user_id, ring_score``.
    ``linked_user_id`` is the first user of the value; ``ring_score`` is that of
    the joined group.  Later payments change nothing but ``ring_id``.
    """
    rows = ledger(transactions).withColumn("us", F.unix_micros("created_at"))
    uses = attribute_uses(rows, pos=position("us", "seq", "id"))
    hubs = uses.groupBy("kind", "value").agg(F.min(F.struct("first_pos", "user_id")).alias("h"), F.count("*").alias("users"))
    hubs = hubs.where("users > 1").select("kind", "value", F.col("h.user_id").alias("hub"))
    links = salted_join(uses, hubs, ["kind", "value"], salts=cfg.salt_buckets, salt_cols=["user_id"]).where("user_id != hub")
    checkpoint_dir(transactions.sparkSession)
    links = links.select("kind", "value", "user_id", "hub", F.col("first_pos").alias("t")).checkpoint()
    groups = connected_components(links.select(F.col("user_id").alias("src"), F.col("hub").alias("dst")), cfg.salt_buckets)
    thresholds = ring_thresholds(star_edges(uses, cfg.salt_buckets), cfg.ring_size_cap, cfg.salt_buckets)
    joined = joining_links(links, cfg.salt_buckets).join(groups, "user_id").join(thresholds, "user_id")
    return joined.select(
        F.concat(F.lit("ring_"), F.col("component").cast("string")).alias("ring_id"), "kind", "value",
        F.col("t.id").alias("transaction_id"), F.timestamp_micros("t.us").alias("created_at"), "t.seq", "user_id",
        F.col("hub").alias("linked_user_id"),
        ring_score(ring_size_at(F.col("thresholds"), F.col("t"), cfg.ring_size_cap), cfg).alias("ring_score"))


def ring_summary(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ring with its sorted member ids."""
    members = ring_members(transactions, None, cfg)
    return members.groupBy("ring_id", "ring_size", "ring_volume").agg(
        F.sort_array(F.collect_list("user_id")).alias("members"))


def ring_member_pairs(transactions: DataFrame, max_ring_size: int | None = None,
                      cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every unordered pair of members of each ring, marking pairs that are directly linked.

    The output is quadratic in ring size by definition; ``max_ring_size``
    leaves out the rings above it.  Members bring the values they share with
    others, so a pair shows by itself whether it is linked.
    """
    members = ring_members(transactions, None, cfg)
    if max_ring_size is not None:
        members = members.where(F.col("ring_size") <= max_ring_size)
    shared = shared_values(attribute_uses(transactions), cfg.salt_buckets)
    names = shared.groupBy("user_id").agg(F.collect_set("name").alias("names"))
    pairs = pairs_within(members.join(names, "user_id"), ["ring_id"], "user_id", carry=("names",), once=True)
    return pairs.select(
        "ring_id", F.least("user_id_a", "user_id_b").alias("user_a"), F.greatest("user_id_a", "user_id_b").alias("user_b"),
        F.arrays_overlap("names_a", "names_b").alias("directly_linked"))


def ring_transactions(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct payment of a ring member, tagged with its ring."""
    members = ring_members(transactions, None, cfg).select("user_id", "ring_id")
    rows = salted_join(ledger(transactions), members, ["user_id"], salts=cfg.salt_buckets, salt_cols=["id"])
    return rows.select(
        F.col("id").alias("transaction_id"), "created_at", "user_id", "ring_id", "amount",
        "device_id", "ip_address")
