"""Erasure with its consequences, missing scores and traces to flagged users, against plain Python."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import tx_frame, tx_row
from riskloom import jobs
from riskloom.plans import reports as R
from riskloom.plans.investigations import trace_to_flagged
from riskloom.plans.rings import detect_rings
from riskloom.plans.scoring import SCORE_COLUMNS
from riskloom.sources.tables import load


@pytest.mark.parametrize("seed", [1, 2])
def test_traces_equal_a_breadth_first_search(spark, seed):
    rnd = random.Random(seed)
    rows = [tx_row(i, rnd.randrange(1, 60), timedelta(minutes=i), device=f"d{rnd.randrange(45)}", ip=f"i{rnd.randrange(45)}") for i in range(90)]
    tx = tx_frame(spark, rows)
    flagged = {3, 17, 40, 999}
    held = defaultdict(set)
    for r in rows:
        held[r[1]] |= {("device", r[3]), ("ip", r[4])}
    linked = {u: {v for v in held if v != u and held[u] & held[v]} for u in held}
    away = {}
    for f in sorted(flagged & held.keys()):
        dist, queue = {f: 0}, [f]
        for u in queue:
            for v in linked[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for u, d in dist.items():
            away.setdefault(u, {})[f] = d
    expected = {}
    for r in detect_rings(tx).collect():
        if r.user_id in away:
            hops, f = min((d, f) for f, d in away[r.user_id].items())
            step = (None, None, None)
            if hops:
                nxt = min(v for v in linked[r.user_id] if away[v].get(f) == hops - 1)
                step = (nxt, *min(held[r.user_id] & held[nxt]))
            expected[r.user_id] = (r.ring_id, hops, f, *step)
    got = trace_to_flagged(tx, spark.createDataFrame([(u,) for u in flagged], "user_id long")).collect()
    assert {r.user_id: (r.ring_id, r.hops, r.flagged_user_id, r.next_user_id, r.kind, r.value) for r in got} == expected
    assert len(got) == len(expected) > 10


def test_missing_scores_are_added_once(spark, odd_dir):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    added = {r.transaction_id: tuple(r) for r in jobs.fill_score_gaps(spark, odd_dir, where).collect()}
    commits = {r.seq for r in load(spark, odd_dir, "score_commits").collect()}
    seqs = {(r.id, r.created_at): r.seq for r in load(spark, odd_dir, "transactions").collect()}
    by_id = defaultdict(list)
    for r in jobs.stream_score_transactions(spark, odd_dir).collect():
        if r.composite_score is not None:
            by_id[r.transaction_id].append((seqs[r.transaction_id, r.created_at], r.created_at, tuple(r)))
    expected = {k: min(v)[2] for k, v in by_id.items() if not any(seq in commits for seq, _, _ in v)}
    assert added == expected and added
    stored = spark.read.parquet(f"{where}/fraud_scores")
    assert stored.count() == stored.select("transaction_id").distinct().count() == len(by_id)
    assert spark.read.parquet(f"{where}/feed").count() == len(added)
    assert not spark.read.parquet(f"{where}/risk_dashboard").isEmpty()


def test_erasure_brings_rings_and_rollup_up_to_date(spark, odd_dir):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.user_id: tuple(r)[1:] for r in jobs.erase_and_refresh(spark, odd_dir, where).collect()}
    before = {r.user_id: r for r in jobs.detect_rings(spark, odd_dir).collect()}
    left = spark.read.parquet(f"{where}/transactions")
    after = {r.user_id: r for r in detect_rings(left).collect()}
    assert got == {u: (r.ring_id, r.ring_size, *((after[u].ring_id, after[u].ring_size, after[u].ring_volume) if u in after else (None,) * 3))
                   for u, r in before.items()}
    assert left.count() < load(spark, odd_dir, "transactions").count()
    scores = jobs.score_transactions(spark, odd_dir).withColumnRenamed("transaction_id", "id").select("id", "created_at", *SCORE_COLUMNS)
    expected = R.risk_dashboard(left.dropDuplicates(["id", "created_at"]).join(scores, ["id", "created_at"]))
    rollup = spark.read.parquet(f"{where}/risk_dashboard")
    assert sorted(map(str, rollup.collect())) == sorted(map(str, expected.collect()))
    assert rollup.agg(F.sum("transaction_count")).first()[0] == left.select("id", "created_at").distinct().count()
