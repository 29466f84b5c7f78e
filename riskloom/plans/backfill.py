"""Whole-ledger jobs: rebuild from an export, and ingest raw payment requests.

``backfill_ledger`` replaces every derived table from a ledger export:
validated rows are written by month, scored in arrival order over the
accepted rows only, the scores are stored and the hourly rollup rebuilt.
``ingest_payment_requests`` turns raw JSON requests into ledger rows;
``ingest_and_score`` also scores them on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.functions import payload as J
from riskloom.operators import quality as Q
from riskloom.plans import reports as R
from riskloom.plans import scoring as SC
from riskloom.sources import ingest as I
from riskloom.session import new_run_dir, path_exists, stored
from riskloom.sources import sinks
from riskloom.sources.tables import ledger, month_of


def accepted_ledger(transactions: DataFrame, users: DataFrame, cards: DataFrame,
                    devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ledger rows that pass validation and resolve every reference, and the rejects with reasons."""
    rows = transactions.select(*sinks.LEDGER_COLUMNS)
    checked = Q.with_reference_check(Q.validate_rows(rows), users, cards, devices)
    fine = F.col("accepted") & F.col("resolved")
    rejected = ledger(checked.where(~fine)).withColumn(
        "errors", F.when(F.col("accepted"), F.array(F.lit("unknown_reference"))).otherwise(F.col("errors")))
    return ledger(checked.where(fine).select(*rows.columns)), rejected.withColumns(
        {"error_count": F.size("errors"), "accepted": F.lit(False)}).drop("resolved")


def backfill_ledger(transactions: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame,
                    location: str, cfg: ScoringConfig = DEFAULT_CONFIG, computed_at=None) -> DataFrame:
    """Rebuild the ledger, score and rollup tables under ``location``; returns the stored scores.

    The tables (``transactions`` partitioned by ``tx_month``,
    ``fraud_scores``, ``risk_dashboard`` and ``rejected_transactions``) are
    replaced, so running the job twice gives the same tables.
    """
    spark = transactions.sparkSession
    accepted, rejected = accepted_ledger(transactions, users, cards, devices)
    rejected.write.mode("overwrite").parquet(f"{location}/rejected_transactions")
    (accepted.withColumn("tx_month", month_of(F.col("created_at")))
     .sortWithinPartitions("tx_month", "user_id", "created_at")
     .write.mode("overwrite").partitionBy("tx_month").parquet(f"{location}/transactions"))
    stored_ledger = sinks.read_ledger(spark, f"{location}/transactions")
    scored = stored(SC.scored_features(stored_ledger, users, cfg).select(
        "id", "created_at", "amount", "merchant_category", "country", *SC.SCORE_COLUMNS), "scored_ledger")
    R.stored_scores(scored, computed_at).write.mode("overwrite").parquet(f"{location}/fraud_scores")
    R.store_rollup(R.risk_dashboard(scored), f"{location}/risk_dashboard")
    return sinks.read_scores(spark, f"{location}/fraud_scores")


def ingest_payment_requests(requests: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame,
                            location: str) -> DataFrame:
    """Parse and validate requests, append accepted payments to the monthly ledger under ``location``.

    Rejected requests are quarantined with their reasons; returns one outcome
    row per distinct request.
    """
    checked = I.resolve_references(I.parse_requests(requests), users, cards, devices)
    stored = f"{location}/transactions"
    sinks.write_monthly(I.accepted_payments(checked, sinks.last_seq(requests.sparkSession, stored)), stored)
    sinks.quarantine(I.rejected_requests(checked), f"{location}/rejected_requests")
    return I.request_results(checked)


def _append_new(rows: DataFrame, location: str, key: str) -> None:
    """Append the rows whose key is not stored at ``location`` yet."""
    spark = rows.sparkSession
    if path_exists(spark, location):
        rows = rows.join(spark.read.parquet(location).select(key), key, "left_anti")
    rows.write.mode("append").parquet(location)


def ingest_and_score(requests: DataFrame, transactions: DataFrame, users: DataFrame, cards: DataFrame,
                     devices: DataFrame, location: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store each accepted request as a payment after the whole ledger, score it once and answer with both.

    Below ``location``: ``transactions`` (by month), ``fraud_scores``, ``feed``,
    ``rejected_requests`` and ``answers``.  Answers are written last, so a run
    that was interrupted is completed by the next one, and requests that have
    an answer are left alone.
    """
    spark, answers = requests.sparkSession, f"{location}/answers"
    checked = I.resolve_references(I.parse_requests(requests), users, cards, devices)
    _append_new(I.rejected_requests(checked), f"{location}/rejected_requests", "request_id")
    history = transactions.select(*sinks.LEDGER_COLUMNS)  # scoring keeps repeated rows once
    if path_exists(spark, answers):
        done = spark.read.parquet(answers)
        checked = checked.join(done.select("request_id"), "request_id", "left_anti")
        earlier = sinks.read_ledger(spark, f"{location}/transactions").select(*sinks.LEDGER_COLUMNS)
        history = history.unionByName(earlier.join(done.select(F.col("transaction_id").alias("id")), "id", "left_semi"))
    last = history.agg(F.max("seq")).first()[0] or 0
    sinks.write_monthly(I.accepted_payments(checked, last), f"{location}/transactions")
    asked = checked.where("accepted").select("request_id", I.request_uuid(F.col("request_id")).alias("id"))
    arrived = sinks.read_ledger(spark, f"{location}/transactions").select(*sinks.LEDGER_COLUMNS).join(asked, "id")
    scores = SC.score_increment(history.unionByName(arrived.drop("request_id")), users, last, cfg)
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    rows = (arrived.withColumnRenamed("id", "transaction_id").join(scores.drop("user_id"), ["transaction_id", "created_at"])
            .join(names, "user_id", "left")
            .withColumn("payload", J.feed_event({name: F.col(name) for name in J.FEED_FIELDS})))
    scored = new_run_dir(spark, "scored_requests")
    rows.write.parquet(scored)
    rows = spark.read.parquet(scored)
    sinks.write_scores(rows.where(F.col("composite_score").isNotNull()).withColumn("computed_at", F.current_timestamp()),
                       f"{location}/fraud_scores")
    _append_new(rows.select("transaction_id", "created_at", "payload"), f"{location}/feed", "transaction_id")
    _append_new(rows.select("request_id", "transaction_id", "created_at", "user_id", "amount", *SC.SCORE_COLUMNS),
                answers, "request_id")
    return spark.read.parquet(answers)
