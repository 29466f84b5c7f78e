"""Register users and cards that are named but not stored, and mend the references to them.

Both kinds get serial ids after the largest stored one.  All references change
in one step, by joins with the table of old and new ids, so a new id that equals
some old one causes no mix-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.numbering import number_rows
from riskloom.operators.skew import salted_join
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import ledger


def _numbered(missing: DataFrame, table: DataFrame) -> DataFrame:
    """Number missing ids after the largest in ``table``: first payment first, those without one last."""
    last = table.agg(F.max("id").alias("last")).first()["last"] or 0
    order = [F.asc_nulls_last("first_at"), F.col("old_id")]
    return number_rows(missing, order, last + 1, "new_id").checkpoint()


def repair_references(transactions: DataFrame, users: DataFrame, cards: DataFrame, salts: int = 16) -> dict[str, DataFrame]:
    """Returns the ``report`` and the mended tables ``users``, ``cards`` and ``transactions``.

    The report has a row per registered user or card: ``entity, old_id, new_id,
    owner_id, payments``.  A card belongs to the payer of its first payment.
    New rows hold what the payments tell: the country and time of the first one.
    What nobody knows yet is stated as such: risk tier ``medium``, issuer
    ``unknown``, and the old id in place of name and last digits.  Replayed
    deliveries count once in the report and stay in the ledger.
    """
    checkpoint_dir(transactions.sparkSession)
    payments = ledger(transactions)
    first = F.min(F.struct("created_at", "seq", "user_id", "country"))
    paying = payments.groupBy(F.col("user_id").alias("old_id")).agg(F.count("*").alias("payments"), first.alias("first"))
    owners = cards.where("user_id is not null").select(F.col("user_id").alias("old_id")).distinct()
    known = users.select(F.col("id").alias("old_id"))
    new_users = paying.join(owners, "old_id", "full").join(known, "old_id", "left_anti").withColumn("first_at", F.col("first.created_at"))
    new_users = _numbered(new_users, users)

    used = payments.where("card_id is not null").groupBy(F.col("card_id").alias("old_id")).agg(
        F.count("*").alias("payments"), first.alias("first"))
    new_cards = used.join(cards.select(F.col("id").alias("old_id")), "old_id", "left_anti").withColumn("first_at", F.col("first.created_at"))
    new_cards = _numbered(new_cards, cards)

    user_ids = new_users.select(F.col("old_id").alias("user_id"), F.col("new_id").alias("new_user"))
    card_ids = new_cards.select(F.col("old_id").alias("card_id"), F.col("new_id").alias("new_card"))

    def with_new_user(rows: DataFrame, spread: list[str]) -> DataFrame:
        return salted_join(rows, user_ids, ["user_id"], "left", salts, spread).withColumn(
            "user_id", F.coalesce("new_user", "user_id")).drop("new_user")

    owned = with_new_user(new_cards.withColumn("user_id", F.col("first.user_id")), ["old_id"])
    count = F.coalesce("payments", F.lit(0)).cast("long").alias("payments")
    report = new_users.select(F.lit("user").alias("entity"), "old_id", "new_id", F.lit(None).cast("long").alias("owner_id"), count).unionByName(
        owned.select(F.lit("card").alias("entity"), "old_id", "new_id", F.col("user_id").alias("owner_id"), count))

    old_id = F.col("old_id").cast("string")
    added_users = new_users.select(
        F.col("new_id").alias("id"), F.concat(F.lit("Account "), old_id).alias("name"),
        F.coalesce("first_at", F.current_timestamp()).alias("created_at"),
        F.coalesce("first.country", F.lit("ZZZ")).alias("home_country"), F.lit("medium").alias("risk_tier"))
    added_cards = owned.select(F.col("new_id").alias("id"), F.right(F.lpad(old_id, 4, "0"), F.lit(4)).alias("last_four"),
                               F.lit("unknown").alias("issuer"), "user_id")
    mended = salted_join(with_new_user(transactions, ["id"]), card_ids, ["card_id"], "left", salts, ["id"])
    return {
        "report": report,
        "users": users.unionByName(added_users),
        "cards": with_new_user(cards, ["id"]).select(*cards.columns).unionByName(added_cards),
        "transactions": mended.withColumn("card_id", F.coalesce("new_card", "card_id")).select(*transactions.columns),
    }
