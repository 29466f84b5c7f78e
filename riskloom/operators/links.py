"""Links between users who share a device, a network address or a card number ending.

Two shapes of the same relation are built here:

* ordered pairs of users (``shared_*_links``, ``user_links``), the edge set a
  fraud analyst reads; its size is quadratic in the number of users of a value;
* star edges, which join each user of a value to the value's earliest user.
  They have one row per (value, user) and keep exactly the connectivity of the
  pairs at every moment, so ring detection and ring growth run on them and
  never build the quadratic pairs.

Values are compared as exact text and nulls never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.pairs import pairs_within
from riskloom.operators.skew import salted_join
from riskloom.session import checkpoint_dir

# Attribute kinds of the ledger that link users: (kind label, column).
LEDGER_ATTRIBUTES = (("device", "device_id"), ("ip", "ip_address"))


def attribute_uses(transactions: DataFrame, pos: Column | None = None,
                   attributes: tuple[tuple[str, str], ...] = LEDGER_ATTRIBUTES) -> DataFrame:
    """One row per (kind, value, user) with the position of the user's first row using the value.

    Without ``pos`` only the distinct triples are returned (column ``first_pos`` is null).
    Exact repeated rows do not change the result.
    """
    parts = []
    for kind, column in attributes:
        sel = transactions.where(F.col(column).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(column).alias("value"), "user_id",
            (pos if pos is not None else F.lit(None).cast("long")).alias("p"))
        parts.append(sel)
    uses = parts[0]
    for part in parts[1:]:
        uses = uses.unionByName(part)
    return uses.groupBy("kind", "value", "user_id").agg(F.min("p").alias("first_pos"))


def card_uses(cards: DataFrame) -> DataFrame:
    """Card owners keyed by the last four digits, in the shape of :func:`attribute_uses`."""
    return (cards.where(F.col("last_four").isNotNull() & F.col("user_id").isNotNull())
            .select(F.lit("card").alias("kind"), F.col("last_four").alias("value"), "user_id")
            .distinct()
            .withColumn("first_pos", F.lit(None).cast("long")))


def shared_values(uses: DataFrame, salts: int = 16) -> DataFrame:
    """``name, user_id, users``: the users of each value that several use, and how many they are."""
    holders = uses.select(F.concat_ws(":", "kind", "value").alias("name"), "user_id").distinct()
    return salted_join(holders, holders.groupBy("name").agg(F.count("*").alias("users")).where("users > 1"), ["name"],
                       salts=salts, salt_cols=["user_id"])


def ordered_pairs(uses: DataFrame, busy_users: int = 16) -> DataFrame:
    """All ordered pairs of different users sharing a value, each pair once.

    The pairs of a value grow with the square of its users, so those of busy
    values are never gathered to drop repeats.  Each row knows which other busy
    values its user has, and a pair counts at the first one that both have.
    Pairs that meet at other values only are few for each user.
    """
    shared = shared_values(uses)
    busy = F.col("users") > busy_users
    named = shared.where(busy).groupBy("user_id").agg(F.collect_set("name").alias("busy"))
    rows = shared.join(named, "user_id", "left").withColumn("busy", F.coalesce("busy", F.array().cast("array<string>")))
    ahead = rows.where(busy).withColumn("busy", F.filter("busy", lambda x: x < F.col("name")))
    crowded, quiet = (pairs_within(part, ["name"], "user_id", carry=("busy",), once=True)
                      .where(~F.arrays_overlap("busy_a", "busy_b"))
                      .select(F.least("user_id_a", "user_id_b").alias("a"), F.greatest("user_id_a", "user_id_b").alias("b"))
                      for part in (ahead, rows.where(~busy)))
    both = F.explode(F.array(F.struct(F.col("a").alias("user_a"), F.col("b").alias("user_b")),
                             F.struct(F.col("b").alias("user_a"), F.col("a").alias("user_b")))).alias("pair")
    return crowded.unionByName(quiet.distinct()).select(both).select("pair.*")


def shared_device_links(transactions: DataFrame) -> DataFrame:
    return ordered_pairs(attribute_uses(transactions, attributes=(("device", "device_id"),)))


def shared_ip_links(transactions: DataFrame) -> DataFrame:
    return ordered_pairs(attribute_uses(transactions, attributes=(("ip", "ip_address"),)))


def shared_card_links(cards: DataFrame) -> DataFrame:
    return ordered_pairs(card_uses(cards))


def user_links(transactions: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """Distinct union of device and address pairs, plus card pairs when ``cards`` is given."""
    uses = attribute_uses(transactions)
    if cards is not None:
        uses = uses.unionByName(card_uses(cards))
    return ordered_pairs(uses)


def star_edges(uses: DataFrame, salts: int = 16) -> DataFrame:
    """Undirected star edges ``(src, dst, t)`` in both directions.

    Each user of a value is joined to the value's hub, its earliest user by
    ``first_pos`` (then smallest id); ``t`` is the later of the two first
    uses, the position from which the link exists.  Between the same two
    users the earliest ``t`` is kept.
    """
    hubs = uses.groupBy("kind", "value").agg(
        F.min(F.struct(F.col("first_pos").alias("hp"), F.col("user_id").alias("hu"))).alias("h"),
        F.count(F.lit(1)).alias("users")).where("users > 1")  # nobody is linked by a value of their own
    hubs = hubs.select("kind", "value", F.col("h.hu").alias("hub"), F.col("h.hp").alias("hub_pos"))
    linked = salted_join(uses, hubs, ["kind", "value"], salts=salts, salt_cols=["user_id"])
    linked = linked.where(F.col("user_id") != F.col("hub"))
    t = F.greatest(F.col("first_pos"), F.col("hub_pos"))
    one = linked.select(F.col("user_id").alias("src"), F.col("hub").alias("dst"), t.alias("t"))
    other = linked.select(F.col("hub").alias("src"), F.col("user_id").alias("dst"), t.alias("t"))
    return one.unionByName(other).groupBy("src", "dst").agg(F.min("t").alias("t"))


def shared_attribute_report(ledger_rows: DataFrame) -> DataFrame:
    """Devices and addresses used by two or more users, with users, payments and first/last time."""
    parts = []
    for kind, column in LEDGER_ATTRIBUTES:
        parts.append(ledger_rows.where(F.col(column).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(column).alias("value"), "user_id", "created_at"))
    rows = parts[0].unionByName(parts[1])
    report = rows.groupBy("kind", "value").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("payments"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return report.where(F.col("users") >= 2)


def users_within_reach(transactions: DataFrame, start: DataFrame) -> DataFrame:
    """``user_id``: the users in ``start`` and all whom links connect with them.

    Each round takes the devices and addresses of the users found last, leaves
    out those looked up before, and finds who else paid from them, until nobody
    new turns up.  A round reads the ledger's user, device and address columns
    and keeps what it needs, so users in other rings never meet a shuffle.
    """
    checkpoint_dir(transactions.sparkSession)
    uses = transactions.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in LEDGER_ATTRIBUTES])).alias("use"))
    uses = uses.select("user_id", "use.kind", "use.value").where("value is not null")
    reached = frontier = start.select("user_id").distinct().checkpoint()
    looked_up = None
    while not frontier.isEmpty():
        values = uses.join(frontier, "user_id", "left_semi").select("kind", "value").distinct()
        if looked_up is not None:
            values = values.join(looked_up, ["kind", "value"], "left_anti")
        values = values.checkpoint()
        looked_up = values if looked_up is None else looked_up.unionByName(values)
        found = uses.join(values, ["kind", "value"], "left_semi").select("user_id").distinct()
        frontier = found.join(reached, "user_id", "left_anti").checkpoint()
        reached = reached.unionByName(frontier)
    return reached
