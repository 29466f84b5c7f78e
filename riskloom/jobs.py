"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file or folder per table (``transactions``, ``users``, ``cards``,
``devices``, ``payment_requests``, ``user_updates``, ``erasure_requests``,
``score_lookups``, ``risk_axes``).  Jobs that store tables write them in a
fresh folder below the session's warehouse (see :mod:`riskloom.session`) and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import dimensions as D
from riskloom.operators import ledger as LG
from riskloom.operators import links as LK
from riskloom.operators import quality as Q
from riskloom.operators import references as RF
from riskloom.plans import backfill as BF
from riskloom.plans import corrections as CR
from riskloom.plans import investigations as IV
from riskloom.plans import reports as R
from riskloom.plans import retirement as RT
from riskloom.plans import reviews as RV
from riskloom.plans import rings as RG
from riskloom.plans import scoring as SC
from riskloom.plans import sql as SQ
from riskloom import schemas
from riskloom.session import new_run_dir, stored
from riskloom.streaming import ingest as SI
from riskloom.streaming import rings as SR
from riskloom.streaming import scoring as ST
from riskloom.sources import sinks
from riskloom.sources.tables import ledger, load, read_table, table_location

FEED_CARRY = ("merchant", "device_id", "ip_address")
STREAM_BATCH_SIZE = 512 * 1024 * 1024  # bytes of stored files


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transactions")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "users")


# Per-payment features and scores

def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.rolling_activity(_tx(spark, data_dir))


def amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.amount_baseline(_tx(spark, data_dir))


def daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.daily_rate(_tx(spark, data_dir))


def novel_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.novel_country(_tx(spark, data_dir), _users(spark, data_dir))


def novel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.novel_category(_tx(spark, data_dir))


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.amount_zscore(_tx(spark, data_dir))


def velocity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.velocity_score(_tx(spark, data_dir))


def deviation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.deviation_score(_tx(spark, data_dir), _users(spark, data_dir))


def ring_size_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.ring_size_as_of(_tx(spark, data_dir))


def ring_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.ring_score(_tx(spark, data_dir))


def ring_growth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.ring_growth_timeline(_tx(spark, data_dir))


def score_transactions(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Score every payment, store the scores at ``location`` (replacing earlier ones) and return them as stored."""
    location = location or new_run_dir(spark, "scored_transactions")
    SC.score_transactions(_tx(spark, data_dir), _users(spark, data_dir)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.flagged_transactions(_tx(spark, data_dir), _users(spark, data_dir))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.risk_band(SC.score_transactions(_tx(spark, data_dir), _users(spark, data_dir)))


# Links and rings

def shared_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.shared_device_links(_tx(spark, data_dir))


def shared_ip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.shared_ip_links(_tx(spark, data_dir))


def shared_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.shared_card_links(load(spark, data_dir, "cards"))


def user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.user_links(_tx(spark, data_dir))


def shared_attribute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.shared_attribute_report(_tx(spark, data_dir).dropDuplicates(["id", "created_at"]))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.user_components(_tx(spark, data_dir))


def detect_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.detect_rings(_tx(spark, data_dir))


def user_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.user_ring(_tx(spark, data_dir), _users(spark, data_dir))


def ring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.ring_summary(_tx(spark, data_dir))


def ring_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.ring_member_pairs(_tx(spark, data_dir))


def ring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.ring_transactions(_tx(spark, data_dir))


def ring_growth_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.ring_growth_by_attribute(_tx(spark, data_dir))


def rings_with_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.rings_with_card_links(_tx(spark, data_dir), load(spark, data_dir, "cards"))


def flagged_ring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _tx(spark, data_dir)
    scored = SC.scored_features(tx, _users(spark, data_dir))
    return R.flagged_ring_alerts(scored, RG.ring_members(tx))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tx, users = _tx(spark, data_dir), _users(spark, data_dir)
    return R.user_risk_profile(SC.scored_features(tx, users), users, RG.ring_members(tx))


# Rollup, heatmap and feed

def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_dashboard(SC.scored_features(_tx(spark, data_dir), _users(spark, data_dir)))


def risk_dashboard(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The hourly rollup, stored at ``location`` (replaced on each refresh) and read back."""
    location = location or new_run_dir(spark, "risk_dashboard") + "/rollup"
    R.store_rollup(_rollup(spark, data_dir), location)
    return spark.read.parquet(location)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dashboard_metrics(_rollup(spark, data_dir))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    countries, categories = R.axis_codes(load(spark, data_dir, "risk_axes"))
    return R.risk_heatmap(_rollup(spark, data_dir), countries, categories)


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    countries, categories = R.axis_codes(load(spark, data_dir, "risk_axes"))
    return R.heatmap_matrix(R.risk_heatmap(_rollup(spark, data_dir), countries, categories), categories)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _users(spark, data_dir)
    scored = SC.scored_features(_tx(spark, data_dir), users, carry=FEED_CARRY)
    return R.feed_payload(scored, users)


def feed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select("transaction_id", "created_at", "payload")


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_breakdown(_feed(spark, data_dir))


def latest_feed(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The events of the ``n`` latest payments; only these are scored."""
    tx, users = _tx(spark, data_dir), _users(spark, data_dir)
    latest = ledger(R.latest(tx.select("id", "created_at", "seq", "user_id").distinct(), n))
    return R.latest_feed(R.feed_payload(SC.scored_selection(tx, users, latest, carry=FEED_CARRY), users), n)


def _stored_scores(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Score the ledger and add the scores that ``location`` lacks; returns the store read back."""
    location = location or new_run_dir(spark, "scores") + "/fraud_scores"
    scored = SC.scored_features(_tx(spark, data_dir), _users(spark, data_dir))
    sinks.write_scores(R.stored_scores(scored), location)
    return sinks.read_scores(spark, location)


def write_scores(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store a score per payment at ``location``; scores stored before keep their values and time."""
    return _stored_scores(spark, data_dir, location)


def transactions_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions_with_scores(_tx(spark, data_dir), _stored_scores(spark, data_dir))


def lookup_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lookup_score(load(spark, data_dir, "score_lookups"), _stored_scores(spark, data_dir))


def flag_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.flag_review(_tx(spark, data_dir), _users(spark, data_dir))


def case_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.case_lookup(load(spark, data_dir, "score_lookups"), _tx(spark, data_dir), _users(spark, data_dir))


def score_lookups_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger as a stream, then answer each lookup with what was stored when it was asked."""
    scores = ST.read_output(spark, _scored_stream(spark, data_dir), "scores")
    return RV.lookups_by_time(load(spark, data_dir, "score_lookups"), load(spark, data_dir, "score_commits"), scores)


def fill_score_gaps(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Find payments whose score was never stored and add their scores as of arrival."""
    scores = ST.read_output(spark, _scored_stream(spark, data_dir), "scores")
    return CR.fill_score_gaps(scores, load(spark, data_dir, "score_commits"), _users(spark, data_dir),
                              location or new_run_dir(spark, "score_gaps"))


def trace_to_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each member of a ring with flagged payments to the nearest flagged user."""
    tx = _tx(spark, data_dir)
    return IV.trace_to_flagged(tx, SC.flagged_transactions(tx, _users(spark, data_dir)).select("user_id"))


# Ledger housekeeping and quality

def read_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, "transactions", table_location(spark, data_dir, "transactions"))


def dedup_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.dedup_ledger(_tx(spark, data_dir).drop("tx_month"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.late_arrivals(_tx(spark, data_dir))


def time_range(spark: SparkSession, data_dir: str, start: str = "2026-06-01 00:00:00",
               end: str = "2026-06-30 23:59:59.999999", user_id: int | None = None) -> DataFrame:
    return LG.time_range(_tx(spark, data_dir), start, end, user_id).drop("tx_month")


def enrich_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.enrich_with_user(_tx(spark, data_dir), _users(spark, data_dir))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger; accepted rows are written, rejected rows quarantined with their errors."""
    checked = Q.validate_rows(_tx(spark, data_dir))
    run = new_run_dir(spark, "validate_rows")
    accepted, rejected = Q.split_valid(checked)
    accepted.write.parquet(run + "/accepted")
    sinks.quarantine(rejected, run + "/rejected")
    return checked.select("id", "created_at", "seq", "accepted", "error_count", "errors")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(_tx(spark, data_dir), _users(spark, data_dir), load(spark, data_dir, "cards"),
                            load(spark, data_dir, "devices"))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_rows(_tx(spark, data_dir), _users(spark, data_dir), load(spark, data_dir, "cards"),
                         load(spark, data_dir, "devices"))


# Table maintenance

def write_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger to a folder partitioned by month and read it back."""
    location = new_run_dir(spark, "ledger") + "/transactions"
    sinks.write_monthly(_tx(spark, data_dir), location)
    return sinks.read_ledger(spark, location)


def expire_months(spark: SparkSession, data_dir: str, before: str = "2026-06") -> DataFrame:
    """Store the ledger by month as a table, drop its months before ``before`` and return the rest."""
    table = sinks.ledger_table(_tx(spark, data_dir), new_run_dir(spark, "retention") + "/transactions")
    sinks.drop_months(spark, table, before)
    return spark.table(table)


def retire_months(spark: SparkSession, data_dir: str, before: str = "2026-07") -> DataFrame:
    """Drop the months before ``before`` but keep their history, and score the remaining payments with it."""
    run = new_run_dir(spark, "retirement")
    table = sinks.ledger_table(_tx(spark, data_dir), run + "/transactions")
    history = RT.retire_months(spark, table, before, run + "/history")
    return RT.score_after(history, spark.table(table), _users(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load the device registry; skipped rows are stored at ``location`` with the key they collided on."""
    devices = load(spark, data_dir, "devices")
    inserted, skipped = D.insert_if_absent(devices, ["id", "fingerprint"], ["first_seen", "id", "fingerprint"])
    skipped.write.mode("overwrite").parquet(location or new_run_dir(spark, "skipped_devices"))
    return inserted


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.assign_serial_ids(_tx(spark, data_dir), _users(spark, data_dir))


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register users and cards that are named but not stored, rewrite the tables and return the new ids."""
    out = RF.repair_references(_tx(spark, data_dir), _users(spark, data_dir), load(spark, data_dir, "cards"))
    run = new_run_dir(spark, "references")
    for name in ("users", "cards", "transactions"):
        out[name].write.parquet(f"{run}/{name}")
    return out["report"]


def update_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the profile changes and rewrite the users table (in a new folder); returns it."""
    updated = D.update_users(_users(spark, data_dir), load(spark, data_dir, "user_updates"))
    location = new_run_dir(spark, "users") + "/users"
    updated.write.parquet(location)
    return spark.read.parquet(location)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the erasure requests, rewrite the four tables and return the per-request report."""
    out = D.cascade_delete(load(spark, data_dir, "erasure_requests"), _users(spark, data_dir),
                           load(spark, data_dir, "cards"), load(spark, data_dir, "devices"), _tx(spark, data_dir))
    run = new_run_dir(spark, "erasure")
    for name in ("users", "cards", "devices", "transactions"):
        out[name].write.parquet(f"{run}/{name}")
    return out["report"]


def erase_and_refresh(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Carry out the erasure requests and bring rings and rollup up to date; returns how rings changed."""
    tables = [load(spark, data_dir, name) for name in ("erasure_requests", "users", "cards", "devices", "transactions")]
    return CR.erase_and_refresh(*tables, location or new_run_dir(spark, "erase_and_refresh"))


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = D.load_dimensions(_users(spark, data_dir), load(spark, data_dir, "cards"), load(spark, data_dir, "devices"))
    run = new_run_dir(spark, "dimensions")
    for name in ("users", "cards", "devices", "quarantine_users", "quarantine_cards", "quarantine_devices"):
        out[name].write.parquet(f"{run}/{name}")
    return out["summary"]



# Whole-ledger jobs

def ingest_payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw payment requests into a new monthly ledger; returns per-request outcomes."""
    run = new_run_dir(spark, "ingest")
    return BF.ingest_payment_requests(load(spark, data_dir, "payment_requests"), _users(spark, data_dir),
                                      load(spark, data_dir, "cards"), load(spark, data_dir, "devices"), run)


def ingest_and_score_requests(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Take in and score the payment requests at ``location``; returns an answer per accepted request."""
    return BF.ingest_and_score(load(spark, data_dir, "payment_requests"), _tx(spark, data_dir), _users(spark, data_dir),
                               load(spark, data_dir, "cards"), load(spark, data_dir, "devices"),
                               location or new_run_dir(spark, "ingest_and_score"))


def backfill_ledger(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild ledger, scores and rollup at ``location``, replacing earlier ones; returns the stored scores."""
    run = location or new_run_dir(spark, "backfill")
    return BF.backfill_ledger(_tx(spark, data_dir), _users(spark, data_dir), load(spark, data_dir, "cards"),
                              load(spark, data_dir, "devices"), run)


def default_cut(transactions: DataFrame, share: float = 0.9) -> int:
    """A seq value leaving about ``share`` of the ledger as history."""
    return int(transactions.agg(F.percentile_approx("seq", share).alias("cut")).first()["cut"])


def score_increment(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Store scores of the history (seq <= cut), then append scores of the newer payments only.

    Returns the appended score rows of the new payments.
    """
    tx, users = _tx(spark, data_dir), _users(spark, data_dir)
    cut = default_cut(tx) if cut is None else cut
    location = new_run_dir(spark, "increment") + "/fraud_scores"
    history = tx.where(F.col("seq") <= cut)
    sinks.write_scores(R.stored_scores(SC.scored_features(history, users)), location)
    new_scores = stored(SC.score_increment(tx, users, cut), "new_scores")
    stamped = new_scores.where(F.col("composite_score").isNotNull()).select(
        "transaction_id", *SC.SCORE_COLUMNS, F.current_timestamp().alias("computed_at"))
    sinks.write_scores(stamped, location)
    return new_scores


def rescore_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.rescore_snapshot(_tx(spark, data_dir), _users(spark, data_dir))


def register_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register scores, rings, the rollup and the scoring functions in the session, and query them."""
    tx, users = _tx(spark, data_dir), _users(spark, data_dir)
    scored = SC.scored_features(tx, users)
    scores = R.stored_scores(scored)
    SQ.register_sql(spark, {
        "transactions": tx, "users": users, "fraud_scores": scores,
        "fraud_rings": RG.ring_members(tx), "live_risk_dashboard": R.risk_dashboard(scored),
        "current_scores": SC.rescore_snapshot(tx, users),
    })
    return spark.sql("""
        SELECT s.transaction_id, s.composite_score,
               composite_of(s.velocity_score, s.deviation_score, s.ring_score) AS recomputed_composite,
               is_flagged(s.composite_score) AS flagged, risk_band_of(s.composite_score) AS band,
               r.ring_id, r.ring_size, ring_score_of(r.ring_size) AS ring_score_now
        FROM fraud_scores s
        JOIN transactions t ON t.id = s.transaction_id
        LEFT JOIN fraud_rings r ON r.user_id = t.user_id""")


# Streams: each job drains the table as a stream (available-now trigger) and returns what it published

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table read as a stream; a single-file table is named by a glob, as stream sources list folders.

    A batch takes files up to a total size, however many these are: each batch has a
    fixed cost, so a table of many small files must not become as many batches.
    """
    location = table_location(spark, data_dir, name)
    if location.endswith(".parquet"):
        head, _, tail = location.rpartition("/")
        location = f"{head}/{{{tail}}}"
    return spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", STREAM_BATCH_SIZE).parquet(location)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _scored_stream(spark: SparkSession, data_dir: str) -> str:
    state = new_run_dir(spark, "stream_scores")
    users = _users(spark, data_dir)
    files = ST.first_numbers(spark, table_location(spark, data_dir, "transactions"))
    _drain(ST.start(_stream(spark, data_dir, "transactions"), users, state, state + "/_checkpoint",
                    {"availableNow": True}, files=files))
    return state


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ST.read_output(spark, _scored_stream(spark, data_dir), "scores")
    return out.select("transaction_id", "created_at", "user_id", *SC.SCORE_COLUMNS)


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.read_output(spark, _scored_stream(spark, data_dir), "feed")


def stream_flagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.read_output(spark, _scored_stream(spark, data_dir), "alerts")


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.current_rollup(spark, _scored_stream(spark, data_dir))


def stream_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "stream_rings")
    _drain(SR.start(_stream(spark, data_dir, "transactions"), state, state + "/_checkpoint", {"availableNow": True}))
    return SR.current_rings(spark, state)


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_dir(spark, "stream_ingest")
    _drain(SI.start(_stream(spark, data_dir, "payment_requests"), _users(spark, data_dir),
                    load(spark, data_dir, "cards"), load(spark, data_dir, "devices"), state,
                    state + "/_checkpoint", {"availableNow": True}))
    return SI.results(spark, state).select("request_id", "accepted", "user_id", "amount", "country", "created_at")
