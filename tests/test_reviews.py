"""Reviews of stored scores, scoring of requests on arrival, and stream scores over any split of the ledger."""

from __future__ import annotations
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans import scoring as SC
from riskloom.session import new_run_dir
from riskloom.sources.tables import load


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_scores_do_not_depend_on_the_split(spark, small_dir):
    folder = new_run_dir(spark, "split")
    load(spark, small_dir, "users").write.parquet(f"{folder}/users")
    tx = load(spark, small_dir, "transactions").drop("tx_month")
    for part in (2, 0, 1):
        tx.where(F.col("user_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{folder}/transactions")
    assert rows(jobs.stream_score_transactions(spark, folder)) == rows(jobs.stream_score_transactions(spark, small_dir))


@pytest.fixture(scope="module")
def factors(spark, small_dir):
    """Per payment: velocity and deviation as of today; per user: the ring."""
    now = {(r.transaction_id, r.created_at): (r.velocity_score, r.deviation_score)
           for r in jobs.rescore_snapshot(spark, small_dir).collect()}
    return now, {r.user_id: r for r in jobs.detect_rings(spark, small_dir).collect()}


def test_flag_review(spark, small_dir, factors):
    now, rings = factors
    amounts = {(r.id, r.created_at): r.amount for r in load(spark, small_dir, "transactions").collect()}
    expected = []
    for r in jobs.score_transactions(spark, small_dir).collect():
        v, d = now[r.transaction_id, r.created_at]
        ring = rings.get(r.user_id)
        share = min(Decimal(1), Decimal("0.7") + Decimal("0.1") * (ring.ring_size - 2)) if ring else Decimal(0)
        today = None if v is None or d is None else (
            (3 * v + 4 * d + 3 * share) / 10).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        flag = today is not None and today >= Decimal("0.75")
        if flag != bool(r.flagged):
            expected.append((r.transaction_id, r.created_at, r.user_id, amounts[r.transaction_id, r.created_at],
                             ring.ring_id, r.composite_score, today, flag))
    assert expected and rows(jobs.flag_review(spark, small_dir)) == sorted(expected, key=str)


def test_case_lookup(spark, small_dir, factors):
    now, rings = factors
    first = {}
    for r in load(spark, small_dir, "transactions").orderBy("seq").collect():
        first.setdefault(r.id.replace("-", "").lower(), r)
    expected = []
    for r in load(spark, small_dir, "score_lookups").collect():
        key = (r.transaction_ref or "").replace("-", "").lower()
        if len(key) == 32 and not set(key) - set("0123456789abcdef"):
            t = first.get(key)
            ring = rings.get(t.user_id) if t else None
            expected.append((r.lookup_id, t and t.user_id, *(now[t.id, t.created_at] if t else (Decimal(0), Decimal(0))),
                             *((ring.ring_id, ring.ring_size, ring.ring_volume) if ring else (None,) * 3)))
    got = rows(jobs.case_lookup(spark, small_dir))
    assert len(got) == len(expected) and {x[0]: x for x in got} == {x[0]: x for x in expected}


def test_stored_payments_are_not_compared_before_scoring(spark, small_dir, monkeypatch):
    given, score = [], SC.score_increment
    monkeypatch.setattr(SC, "score_increment", lambda payments, *how: given.append(payments) or score(payments, *how))
    jobs.ingest_and_score_requests(spark, small_dir)
    assert "Deduplicate [id#" not in given[0]._jdf.queryExecution().analyzed().toString()


def test_factors_from_sql(spark, small_dir, factors):
    jobs.register_sql(spark, small_dir)
    (name, at), (v, d) = next((k, x) for k, x in factors[0].items() if x[0])
    found = spark.sql(f"SELECT velocity_now('{name}'), deviation_now('{name}'), velocity_now('none')").first()
    assert tuple(found) == (v, d, 0)
    ring = spark.sql("SELECT * FROM user_fraud_ring(-1)").collect()
    assert [tuple(r) for r in ring] == [(None, None, None)]
