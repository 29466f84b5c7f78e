"""Dimension maintenance: keyed loads, new account numbers, profile updates, erasure.

All operations are joins and grouped aggregates over the tables; nothing is
looped over on the driver except the rounds of :func:`insert_if_absent`, whose
count is the length of the longest chain of colliding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.numbering import number_rows
from riskloom.operators.quality import error_list, rule_violations
from riskloom.session import checkpoint_dir


def insert_if_absent(new: DataFrame, keys: list[str], order: list[str], existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load rows in ``order`` so that a row colliding on any of ``keys`` with an inserted row is skipped.

    Returns ``(inserted, skipped)``; ``skipped`` carries ``collided_on``, the
    first key it shares with an inserted row.  Rows already in ``existing``
    count as inserted before any new row.

    The greedy load is resolved in rounds: a pending row that comes first in
    every key group among the pending rows cannot be blocked any more and is
    inserted; pending rows sharing a key with it are skipped.  Each round
    settles at least the earliest pending row; in practice chains of
    collisions are short and two or three rounds suffice.
    """
    checkpoint_dir(new.sparkSession)
    cols = new.columns
    counted = new.groupBy(*cols).agg(F.count("*").cast("int").alias("_copies"))
    # an exact copy shares every key with its first row
    copies = counted.where("_copies > 1").withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
    new = counted.select(*cols)
    pending = new.withColumn("_o", F.struct(*[F.col(c) for c in order] + [F.col(c) for c in cols]))
    pending = pending.withColumn("_rid", F.xxhash64(*[F.col(c) for c in cols]))
    inserted = existing.select(*cols) if existing is not None else None
    skipped_parts: list[DataFrame] = []

    def drop_blocked(rows: DataFrame, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
        blocked = None
        for key in keys:
            hit = rows.join(taken.select(key).distinct(), key, "left_semi").withColumn("collided_on", F.lit(key))
            blocked = hit if blocked is None else blocked.unionByName(hit)
        blocked = blocked.groupBy(*rows.columns).agg(F.first("collided_on").alias("collided_on"))
        remaining = rows.join(blocked.select("_rid", "_o"), ["_rid", "_o"], "left_anti")
        return remaining, blocked

    if inserted is not None:
        pending, blocked = drop_blocked(pending, inserted)
        skipped_parts.append(blocked)
    pending = pending.checkpoint()
    while not pending.isEmpty():
        # A winner is first in each of its key groups among all pending rows.
        ok = pending
        for key in keys:
            ok = ok.withColumn(f"_f_{key}", F.min("_o").over(Window.partitionBy(key)))
        cond = None
        for key in keys:
            c = F.col("_o") == F.col(f"_f_{key}")
            cond = c if cond is None else cond & c
        winners = ok.where(cond).drop(*[f"_f_{k}" for k in keys]).checkpoint()
        rest = pending.join(winners.select("_rid", "_o"), ["_rid", "_o"], "left_anti")
        rest, blocked = drop_blocked(rest, winners)
        skipped_parts.append(blocked)
        inserted = winners.drop("_o", "_rid") if inserted is None else inserted.unionByName(
            winners.drop("_o", "_rid"))
        pending = rest.checkpoint()
    skipped = copies.select(*cols, F.lit(keys[0]).alias("collided_on"))
    for part in skipped_parts:
        skipped = skipped.unionByName(part.drop("_o", "_rid"))
    if inserted is None:
        inserted = new.limit(0)
    return inserted, skipped


def assign_serial_ids(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Number accounts that pay but are missing from ``users`` after the largest existing id.

    Accounts are ordered by first payment time, then old id.
    """
    known = users.select(F.col("id").alias("user_id"))
    # grouped first, so that a busy account reaches the join as one row
    fresh = transactions.groupBy("user_id").agg(F.min("created_at").alias("first_at")).join(known, "user_id", "left_anti")
    top = users.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = number_rows(fresh, [F.col("first_at"), F.col("user_id")], top + 1, "new_id")
    return numbered.select(F.col("user_id").alias("old_user_id"), "new_id", "first_at")


def update_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply profile changes in (changed_at, update_id) order; null fields leave values unchanged."""
    order = F.struct("changed_at", "update_id")
    latest = updates.groupBy("user_id").agg(
        F.max(F.when(F.col("home_country").isNotNull(), F.struct(order.alias("o"), F.col("home_country").alias("v"))))
        .alias("hc"),
        F.max(F.when(F.col("risk_tier").isNotNull(), F.struct(order.alias("o"), F.col("risk_tier").alias("v"))))
        .alias("rt"),
    ).withColumnRenamed("user_id", "id")
    joined = users.join(latest, "id", "left")
    return joined.select(
        "id", "name", "created_at",
        F.coalesce(F.col("hc.v"), F.col("home_country")).alias("home_country"),
        F.coalesce(F.col("rt.v"), F.col("risk_tier")).alias("risk_tier"))


def cascade_delete(requests: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame,
                   transactions: DataFrame) -> dict[str, DataFrame]:
    """Carry out erasure requests together.

    A user takes their cards and every payment by them or on their cards; a
    card takes its payments; a device is refused while any remaining payment
    uses it.  Returns the per-request ``report`` and the four rewritten
    tables (``users``, ``cards``, ``devices``, ``transactions``).
    """
    req = requests.select("request_id", F.lower(F.trim("entity")).alias("entity"),
                          F.col("entity_ref").alias("ref"))
    user_ids = users.select(F.col("id").cast("string").alias("ref"), F.col("id").alias("uid")).distinct()
    card_rows = cards.select(F.col("id").cast("string").alias("ref"), F.col("id").alias("cid"),
                             F.col("user_id").alias("owner"))
    device_counts = devices.groupBy(F.col("id").alias("ref")).agg(F.count(F.lit(1)).alias("n_dev"))

    user_req = req.where(F.col("entity") == "user").join(user_ids, "ref")
    card_req = req.where(F.col("entity") == "card").join(card_rows.select("ref", "cid"), "ref")
    device_req = req.where(F.col("entity") == "device").join(device_counts, "ref")

    gone_users = user_req.select(F.col("uid").alias("user_id")).distinct()
    gone_cards = (card_req.select(F.col("cid").alias("card_id"))
                  .unionByName(cards.join(gone_users, "user_id", "left_semi")
                               .select(F.col("id").alias("card_id")))
                  .distinct())
    tx_left = (transactions.join(gone_users, "user_id", "left_anti")
               .join(gone_cards, "card_id", "left_anti"))
    in_use = tx_left.where(F.col("device_id").isNotNull()).select(F.col("device_id").alias("ref")).distinct()
    device_req = device_req.join(in_use.withColumn("used", F.lit(True)), "ref", "left")
    gone_devices = device_req.where(F.col("used").isNull()).select(F.col("ref").alias("id")).distinct()

    # Per-request counts of rows removed, each request counted on its own.
    tx_by_user = transactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    tx_by_card = transactions.groupBy("card_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owned = cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("owner"))
    user_cards = user_req.join(owned, user_req["uid"] == owned["owner"]).select("request_id", "uid", "card_id")
    other_on_cards = (user_cards.join(tx_by_card, "card_id")
                      .where(F.col("user_id") != F.col("uid"))
                      .groupBy("request_id").agg(F.sum("n").alias("n_other")))
    user_report = (user_req.join(tx_by_user, user_req["uid"] == tx_by_user["user_id"], "left")
                   .join(user_cards.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_cards")), "request_id", "left")
                   .join(other_on_cards, "request_id", "left")
                   .select("request_id", F.lit("applied").alias("status"), F.lit(1).cast("long").alias("users_removed"),
                           F.coalesce("n_cards", F.lit(0)).cast("long").alias("cards_removed"),
                           F.lit(0).cast("long").alias("devices_removed"),
                           (F.coalesce("n", F.lit(0)) + F.coalesce("n_other", F.lit(0))).cast("long")
                           .alias("transactions_removed")))
    tx_on_card = transactions.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    card_report = (card_req.join(tx_on_card, card_req["cid"] == tx_on_card["card_id"], "left")
                   .select("request_id", F.lit("applied").alias("status"), F.lit(0).cast("long").alias("users_removed"),
                           F.lit(1).cast("long").alias("cards_removed"), F.lit(0).cast("long").alias("devices_removed"),
                           F.coalesce("n", F.lit(0)).cast("long").alias("transactions_removed")))
    device_report = device_req.select(
        "request_id", F.when(F.col("used").isNull(), F.lit("applied")).otherwise(F.lit("refused")).alias("status"),
        F.lit(0).cast("long").alias("users_removed"), F.lit(0).cast("long").alias("cards_removed"),
        F.when(F.col("used").isNull(), F.col("n_dev")).otherwise(F.lit(0)).cast("long").alias("devices_removed"),
        F.lit(0).cast("long").alias("transactions_removed"))
    found = user_report.unionByName(card_report).unionByName(device_report)
    missing = req.join(found.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit("not_found").alias("status"),
        *[F.lit(0).cast("long").alias(c) for c in ("users_removed", "cards_removed", "devices_removed",
                                                   "transactions_removed")])
    return {
        "report": found.unionByName(missing),
        "users": users.join(gone_users.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "cards": cards.join(gone_cards.withColumnRenamed("card_id", "id"), "id", "left_anti"),
        "devices": devices.join(gone_devices, "id", "left_anti"),
        "transactions": tx_left,
    }


def load_dimensions(users: DataFrame, cards: DataFrame, devices: DataFrame) -> dict[str, DataFrame]:
    """Bulk-load the three dimensions: reject rule breakers, then skip key collisions.

    Users: of rows sharing an id, the earliest ``created_at`` (then smallest
    name) loads.  Cards: of rows sharing an id, the smallest owner (then last
    four) loads, and the owner must be a loaded user.  Devices: the earlier
    row wins on id or fingerprint (see :func:`insert_if_absent`).  Returns the
    loaded tables, the quarantined rows with reasons and a ``summary``.
    """
    def checked(df: DataFrame, table: str, extra=None) -> tuple[DataFrame, DataFrame]:
        rules = rule_violations(table, extra)
        c = df.withColumn("reasons", error_list(rules))
        return c.where(F.size("reasons") == 0).drop("reasons"), c.where(F.size("reasons") > 0)

    def first_per_key(df: DataFrame, key: str, order: list) -> tuple[DataFrame, DataFrame]:
        ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        return (ranked.where(F.col("_r") == 1).drop("_r"),
                ranked.where(F.col("_r") > 1).drop("_r").withColumn("reasons", F.array(F.lit(f"{key}_taken"))))

    u_ok, u_bad = checked(users, "users")
    u_loaded, u_skip = first_per_key(u_ok, "id", ["created_at", "name"])
    owner_known = F.col("user_id").isNull() | F.col("_known").isNotNull()
    c_marked = cards.join(u_loaded.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")),
                          "user_id", "left")
    c_ok, c_bad = checked(c_marked, "cards", {"owner_unknown": ~owner_known})
    c_ok, c_bad = c_ok.drop("_known"), c_bad.drop("_known")
    c_loaded, c_skip = first_per_key(c_ok, "id", ["user_id", "last_four"])
    d_ok, d_bad = checked(devices, "devices")
    d_loaded, d_skip = insert_if_absent(d_ok, ["id", "fingerprint"], ["first_seen", "id", "fingerprint"])
    d_skip = d_skip.withColumn("reasons", F.array(F.concat(F.col("collided_on"), F.lit("_taken")))).drop(
        "collided_on")

    def tagged(df: DataFrame, table: str, kind: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"))

    parts = []
    for table, rows_in, loaded, skipped, rejected in (("users", users, u_loaded, u_skip, u_bad),
                                                      ("cards", cards, c_loaded, c_skip, c_bad),
                                                      ("devices", devices, d_loaded, d_skip, d_bad)):
        parts += [tagged(rows_in, table, "in"), tagged(loaded, table, "loaded"),
                  tagged(skipped, table, "skipped"), tagged(rejected, table, "rejected")]
    tags = parts[0]
    for p in parts[1:]:
        tags = tags.unionByName(p)
    report = tags.groupBy("table_name").agg(*[
        F.count(F.when(F.col("kind") == k, F.lit(1))).alias(f"rows_{k}")
        for k in ("in", "loaded", "skipped", "rejected")])

    return {
        "users": u_loaded, "cards": c_loaded.select(*cards.columns), "devices": d_loaded.select(*devices.columns),
        "quarantine_users": u_bad.unionByName(u_skip),
        "quarantine_cards": c_bad.unionByName(c_skip.select(*c_bad.columns)),
        "quarantine_devices": d_bad.unionByName(d_skip),
        "summary": report,
    }
