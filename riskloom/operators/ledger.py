"""Ledger housekeeping: replayed deliveries, late rows, time slices, payer details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.features import floor_div
from riskloom.operators.skew import salted_join
from riskloom.sources.tables import month_of

# Number of arrival ranges a user's history is cut into for running maxima.
ARRIVAL_RANGES = 4096


def dedup_ledger(transactions: DataFrame) -> DataFrame:
    """One row per distinct (id, created_at) with the number of extra copies dropped."""
    others = [c for c in transactions.columns if c not in ("id", "created_at")]
    return transactions.groupBy("id", "created_at").agg(
        *[F.first(c).alias(c) for c in others],
        (F.count(F.lit(1)) - 1).alias("duplicates"))


def late_arrivals(transactions: DataFrame, ranges: int = ARRIVAL_RANGES) -> DataFrame:
    """Payments that arrived after later-dated payments of the same user, with the lateness in µs.

    A row is late when an earlier-arrived row (smaller ``seq``) of its user
    has a later ``created_at``.  The running maximum of ``created_at`` in
    arrival order is split into arrival ranges, so one very active user is
    spread over many tasks: in-range running maxima plus the maxima of the
    earlier ranges, read from a small per-(user, range) table.
    """
    rows = transactions.dropDuplicates(["id", "created_at"]).withColumn("us", F.unix_micros("created_at"))
    bounds = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rows.select(F.col("id").alias("transaction_id"), "created_at", "user_id", "seq",
                           F.lit(None).cast("long").alias("lateness_us")).limit(0)
    width = max(1, (bounds["hi"] - bounds["lo"]) // ranges + 1)
    rows = rows.withColumn("r", floor_div(F.col("seq") - F.lit(bounds["lo"]), width))
    in_range = Window.partitionBy("user_id", "r").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_max", F.max("us").over(in_range))
    per_range = rows.groupBy("user_id", "r").agg(F.max("us").alias("range_max"))
    earlier = Window.partitionBy("user_id").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select("user_id", "r", F.max("range_max").over(earlier).alias("before_max"))
    joined = rows.join(per_range, ["user_id", "r"], "left")
    latest_before = F.greatest(F.col("in_max"), F.col("before_max"))
    return joined.where(latest_before > F.col("us")).select(
        F.col("id").alias("transaction_id"), "created_at", "user_id", "seq",
        (latest_before - F.col("us")).alias("lateness_us"))


def time_range(transactions: DataFrame, start, end, user_id: int | None = None) -> DataFrame:
    """Rows with ``start <= created_at <= end`` (and of one user when given), repeats kept.

    When the ledger is partitioned by ``tx_month`` the month predicate lets
    the scan skip whole partitions.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    cond = F.col("created_at").between(lo, hi)
    if "tx_month" in transactions.columns:
        cond = cond & F.col("tx_month").between(month_of(lo), month_of(hi))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return transactions.where(cond)


def enrich_with_user(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Each payment, repeats included, with the payer's home country and name (null if unknown)."""
    payers = users.select(F.col("id").alias("user_id"), "home_country", F.col("name").alias("user_name"))
    return salted_join(transactions, payers, ["user_id"], "left", salt_cols=["id"]).select(
        F.col("id").alias("transaction_id"), "created_at", "seq", "user_id", "home_country", "user_name")
