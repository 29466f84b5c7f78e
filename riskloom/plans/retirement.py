"""Retire old months of payments without changing the scores of later ones.

The months that go leave a :class:`~riskloom.operators.history.History` behind.
The remaining payments are scored from the remaining ledger and that history
alone, and get the values that the full ledger gives them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.operators.features import arrival_features, position
from riskloom.operators.growth import earliest_members, thresholds_of
from riskloom.operators.history import RECENT_COLUMNS, History, ring_links, summarise
from riskloom.operators.links import attribute_uses
from riskloom.plans.scoring import SCORE_COLUMNS, add_scores, arrival_events, homes
from riskloom.sources.sinks import drop_months
from riskloom.sources.tables import ledger


def month_start_us(month: str) -> int:
    """Start of a UTC month 'yyyy-MM' in microseconds."""
    return int(datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc).timestamp()) * 1_000_000


def retire_months(spark: SparkSession, table: str, before: str, location: str, earlier: History | None = None,
                  cfg: ScoringConfig = DEFAULT_CONFIG) -> History:
    """Drop the months before ``before`` from a ledger table; their history is stored at ``location`` and returned.

    ``earlier`` is the history of months retired before.
    """
    retired = ledger(spark.table(table).where(F.col("tx_month") < before)).withColumn("us", F.unix_micros("created_at"))
    summarise(retired, month_start_us(before), cfg, earlier).write(location)
    drop_months(spark, table, before)
    return History.read(spark, location)


def score_after(history: History, transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every payment of a ledger that continues ``history``, as of its arrival."""
    none = F.lit(None).cast("string")
    context = history.recent.select(*RECENT_COLUMNS, F.timestamp_micros("us").alias("created_at"), F.lit(0).alias("tie"),
                                    none.alias("country"), none.alias("merchant_category"), F.lit(False).alias("scored"))
    rows = transactions.withColumn("us", F.unix_micros("created_at"))
    uses = attribute_uses(rows, pos=position("us", "seq"))
    links = ring_links(uses, history.hubs, history.members, cfg.salt_buckets)
    thresholds = thresholds_of(earliest_members(links, cfg.ring_size_cap, cfg.salt_buckets))
    user_level = homes(users).join(thresholds, "user_id", "full")
    features = arrival_features(arrival_events(transactions).unionByName(context), cfg, user_level, history.totals, history.seen)
    return add_scores(features, cfg).select(F.col("id").alias("transaction_id"), "created_at", "user_id", *SCORE_COLUMNS)
