"""Scores as of arrival: hand-worked edge cases and a row-at-a-time model."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import model_rows, tx_frame, tx_row, users_frame
from model import score_rows
from riskloom.config import MICROS_PER_HOUR, ScoringConfig
from riskloom.operators.features import bucketed_rows
from riskloom.plans import scoring as SC
from riskloom.plans.scoring import arrival_events
from riskloom.sources.tables import load

D = Decimal
MIN = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def scores_by_seq(spark, rows, homes, cfg=ScoringConfig()):
    out = SC.scored_features(tx_frame(spark, rows), users_frame(spark, homes), cfg).collect()
    return {r.seq: (r.velocity_score, r.deviation_score, r.ring_score, r.composite_score, r.flagged) for r in out}


def expect(v, d, r, c):
    def to(x):
        return None if x is None else D(x)
    comp = to(c)
    return (to(v), to(d), to(r), comp, None if comp is None else comp >= D("0.75"))


def test_first_purchase(spark):
    got = scores_by_seq(spark, [tx_row(1, 99901, timedelta(0), "250.00")], {99901: "USA"})
    assert got[1] == expect("0.45", "0.20", "0.00", "0.22")


def test_window_edges_are_inclusive_to_the_microsecond(spark):
    rows = [tx_row(1, 1, timedelta(0)), tx_row(2, 1, 10 * MIN), tx_row(3, 1, 20 * MIN + timedelta(microseconds=1)),
            tx_row(4, 1, HOUR), tx_row(5, 1, 24 * HOUR)]
    got = scores_by_seq(spark, rows, {1: "USA"})
    assert got[1] == expect("0.33", "0.20", "0.00", "0.18")
    assert got[2] == expect("0.66", "0.00", "0.00", "0.20")
    assert got[3] == expect("0.69", "0.00", "0.00", "0.21")
    assert got[4] == expect("0.87", "0.00", "0.00", "0.26")
    assert got[5] == expect("0.49", "0.00", "0.00", "0.15")


def test_equal_times_see_only_earlier_arrivals(spark):
    rows = [tx_row(i, 1, timedelta(0)) for i in (1, 2, 3)]
    got = scores_by_seq(spark, rows, {1: "USA"})
    assert got[1] == expect("0.33", "0.20", "0.00", "0.18")
    assert got[2] == expect("0.66", "0.00", "0.00", "0.20")
    assert got[3] == expect("0.99", "0.00", "0.00", "0.30")


def test_deviation_fallbacks_and_cap(spark):
    rows = [tx_row(1, 1, timedelta(0)), tx_row(2, 1, 2 * DAY, "200.00"),
            tx_row(3, 1, 4 * DAY, "300.00", category="travel", country="GBR"),
            tx_row(4, 1, 6 * DAY, "900.00", category="travel", country="GBR")]
    got = scores_by_seq(spark, rows, {1: "USA"})
    assert got[1] == expect("0.33", "0.20", "0.00", "0.18")
    assert got[2] == expect("0.41", "0.17", "0.00", "0.19")
    assert got[3] == expect("0.41", "0.85", "0.00", "0.46")
    assert got[4] == expect("0.61", "0.50", "0.00", "0.38")


def test_rings_merge_over_time(spark):
    rows = [tx_row(1, 1, 0 * MIN, device="A"), tx_row(2, 2, 1 * MIN, device="A", ip="B"),
            tx_row(3, 3, 2 * MIN, ip="B"), tx_row(4, 4, 3 * MIN, device="C"), tx_row(5, 5, 4 * MIN, device="C"),
            tx_row(6, 3, 5 * MIN, "1000.00", device="C", category="transfer", country="RUS"),
            tx_row(7, 6, 6 * MIN)]
    got = scores_by_seq(spark, rows, {u: "USA" for u in range(1, 7)})
    assert got[1] == expect("0.33", "0.20", "0.00", "0.18")
    assert got[2] == expect("0.33", "0.20", "0.70", "0.39")
    assert got[3] == expect("0.33", "0.20", "0.80", "0.42")
    assert got[4] == expect("0.33", "0.20", "0.00", "0.18")
    assert got[5] == expect("0.33", "0.20", "0.70", "0.39")
    assert got[6] == expect("1.00", "1.00", "1.00", "1.00")
    assert got[7] == expect("0.33", "0.20", "0.00", "0.18")


def test_numeric_edges(spark):
    rows = [tx_row(1, 1, timedelta(0), "6.25"), tx_row(2, 2, timedelta(0), "0.00"),
            tx_row(3, 3, timedelta(0), "-500.00"), tx_row(4, 2, MIN, "10.00"), tx_row(5, 3, 2 * DAY, "50.00")]
    got = scores_by_seq(spark, rows, {1: "USA", 2: "USA", 3: "USA"})
    assert got[1] == expect("0.26", "0.20", "0.00", "0.16")
    assert got[2] == expect("0.25", "0.20", "0.00", "0.16")
    assert got[3] == expect("0.00", "0.20", "0.00", "0.08")
    assert got[4] == expect(None, "0.00", "0.00", None)
    assert got[5] == expect("0.24", "0.00", "0.00", "0.07")


def test_late_row_in_batch_is_sorted_by_time(spark):
    rows = [tx_row(1, 1, 60 * MIN), tx_row(2, 1, 55 * MIN, "200.00")]
    got = scores_by_seq(spark, rows, {1: "USA"})
    assert got[2] == expect("0.41", "0.20", "0.00", "0.20")
    assert got[1] == expect("0.62", "0.08", "0.00", "0.22")


def test_flag_at_rounding_edge():
    from riskloom.functions import scoring as S
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(D("0.35"), D("0.85"), D("1.00"))], "v decimal(5,2), d decimal(5,2), r decimal(5,2)")
    cfg = ScoringConfig()
    row = df.select(S.composite_score(F.col("v"), F.col("d"), F.col("r"), cfg).alias("c")).first()
    assert row.c == D("0.75")


def _compare_with_model(spark, tx, users, cfg=ScoringConfig()):
    ledger = tx.dropDuplicates(["id", "created_at"])
    rows = sorted(model_rows(ledger), key=lambda r: (r["us"], r["seq"]))
    homes = {r.id: r.home_country for r in users.collect()}
    model = score_rows(rows, homes)
    got = SC.scored_features(tx, users, cfg).collect()
    assert len(got) == len(model)
    fields = ["velocity_score", "deviation_score", "ring_score", "composite_score", "flagged", "ring_size",
              "cnt_10m", "cnt_1h", "cnt_24h", "sum_10m", "sum_1h", "sum_24h", "prior_count", "prior_sum",
              "new_country", "new_category"]
    bad = []
    for r in got:
        m = model[(r.id, r.us)]
        for f in fields:
            if getattr(r, f) != m[f]:
                bad.append((f, r.id, getattr(r, f), m[f]))
    assert not bad, bad[:10]


def test_matches_row_model_on_odd_tables(spark, odd_dir):
    _compare_with_model(spark, load(spark, odd_dir, "transactions"), load(spark, odd_dir, "users"))


def test_few_rows_are_copied_as_context(spark, small_dir):
    payments = load(spark, small_dir, "transactions").dropDuplicates(["id", "created_at"])
    assert bucketed_rows(arrival_events(payments), ScoringConfig()).count() < 1.1 * payments.count()


@pytest.mark.parametrize("bucket_hours", [1, 7, 24 * 3])
def test_bucket_width_does_not_change_scores(spark, small_dir, bucket_hours):
    cfg = ScoringConfig(bucket_us=bucket_hours * MICROS_PER_HOUR)
    _compare_with_model(spark, load(spark, small_dir, "transactions"), load(spark, small_dir, "users"), cfg)


def test_later_rows_never_change_earlier_scores(spark, small_dir):
    tx = load(spark, small_dir, "transactions")
    users = load(spark, small_dir, "users")
    full = {(r.transaction_id, r.created_at): r for r in SC.score_transactions(tx, users).collect()}
    cut = tx.orderBy("created_at", "seq").select("created_at", "seq").collect()
    mid = cut[len(cut) // 2]
    early = tx.where((F.col("created_at") < mid.created_at) |
                     ((F.col("created_at") == mid.created_at) & (F.col("seq") <= mid.seq)))
    for r in SC.score_transactions(early, users).collect():
        assert full[(r.transaction_id, r.created_at)] == r


def test_unlinked_user_is_never_flagged(spark, small_dir):
    tx = load(spark, small_dir, "transactions")
    scored = SC.scored_features(tx, load(spark, small_dir, "users"))
    assert scored.where(F.col("flagged") & (F.col("ring_size") < 2)).count() == 0
