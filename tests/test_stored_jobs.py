"""Jobs run twice at one location, rings over any split of the ledger, and long chains of collisions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.operators.dimensions import insert_if_absent
from riskloom.plans.rings import detect_rings
from riskloom.session import new_run_dir
from riskloom.sources.ingest import accepted_payments
from riskloom.sources.tables import load
from riskloom.streaming.rings import RingTracker, current_rings


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_jobs_can_run_again(spark, small_dir):
    place = new_run_dir(spark, "twice")
    once = rows(jobs.write_scores(spark, small_dir, f"{place}/scores"))
    assert rows(jobs.write_scores(spark, small_dir, f"{place}/scores")) == once  # the time of scoring included
    for job in (jobs.score_transactions, jobs.risk_dashboard):
        once = rows(job(spark, small_dir, f"{place}/{job.__name__}"))
        assert rows(job(spark, small_dir, f"{place}/{job.__name__}")) == once
        assert rows(spark.read.parquet(f"{place}/{job.__name__}")) == once


def test_stream_rings_do_not_depend_on_the_split(spark, small_dir):
    tx, state = load(spark, small_dir, "transactions"), new_run_dir(spark, "rings")
    tracker = RingTracker(state)
    for batch, part in enumerate((2, 0, 1)):  # by user, so that later batches bring earlier users of a shared value
        tracker(tx.where(F.col("user_id") % 3 == part), batch)
    assert rows(current_rings(spark, state)) == rows(detect_rings(tx))


def test_long_chain_of_collisions(spark):
    # row k shares its id with row k - 1 or its fingerprint with row k + 1, so every second row stays
    devices = [(f"d{(k + 1) // 2}", f"f{k // 2}", k) for k in range(140)]
    table = spark.createDataFrame(devices + devices[:1], "id string, fingerprint string, first_seen long")
    inserted, skipped = insert_if_absent(table, ["id", "fingerprint"], ["first_seen"])
    assert sorted(r["first_seen"] for r in inserted.collect()) == list(range(0, 140, 2))
    assert sorted(r["first_seen"] for r in skipped.collect()) == [0, *range(1, 140, 2)]


def test_arrival_numbers_go_on_after_earlier_batches(spark):
    start = datetime(2026, 5, 1)
    made = [(k, start + timedelta(seconds=k // 150 * 50), True, k) for k in range(450)]
    columns = "request_id long, received_at timestamp, accepted boolean, user_id_v long"
    checked = spark.createDataFrame(made, columns).selectExpr(
        "*", "1L card_id_v", "'d' device_id", "'i' ip_address", "1.00 amount_v", "'m' merchant", "'c' merchant_category",
        "'USA' country", "'approved' status_v")
    assert sorted((r["seq"], r["user_id"]) for r in accepted_payments(checked, 7).collect()) == [(8 + k, k) for k in range(450)]
