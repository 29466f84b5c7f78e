"""Reports, ring tables and the backfill against plain Python over the row model."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import _us, model_rows, tx_frame, tx_row, users_frame
from model import components, score_rows
from riskloom import jobs, schemas
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.scoring import risk_band
from riskloom.operators.ledger import time_range
from riskloom.operators.links import ordered_pairs
from riskloom.plans.backfill import backfill_ledger
from riskloom.sources.tables import load

SCORES = ("velocity_score", "deviation_score", "ring_score", "composite_score", "flagged")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    """Distinct payments in arrival order, each with its scores by the row model."""
    distinct = load(spark, folder, "transactions").dropDuplicates(["id", "created_at"])
    rows = sorted(model_rows(distinct), key=lambda r: (r["us"], r["seq"]))
    scores = score_rows(rows, {r.id: r.home_country for r in load(spark, folder, "users").collect()})
    return [r | scores[r["id"], r["us"]] for r in rows]


@pytest.fixture(scope="module")
def rings(ledger):
    """By ring id, the sorted members."""
    return ring_groups([(kind, r[kind], r["user_id"]) for r in ledger for kind in ("device_id", "ip_address")])


def ring_groups(uses):
    first, pairs = {}, []
    for kind, value, user in uses:
        if value is not None:
            pairs.append((first.setdefault((kind, value), user), user))
    groups = defaultdict(list)
    for user, label in components(pairs).items():
        groups[f"ring_{label}"].append(user)
    return {k: sorted(v) for k, v in groups.items() if len(v) > 1}


def test_flagged_payments_and_their_rings(spark, folder, ledger, rings):
    flagged = [r for r in ledger if r["flagged"]]
    got = jobs.flagged_transactions(spark, folder).collect()
    assert {(r.transaction_id, _us(r.created_at), r.composite_score) for r in got} == {
        (r["id"], r["us"], r["composite_score"]) for r in flagged} and len(got) == len(flagged)
    ring_of = {u: ring for ring, members in rings.items() for u in members}
    expected = defaultdict(list)
    for r in flagged:
        if r["user_id"] in ring_of:
            expected[ring_of[r["user_id"]]].append(r)
    alerts = {r.ring_id: (r.ring_size, r.flagged_count, r.flagged_volume, _us(r.first_flagged_at), _us(r.last_flagged_at))
              for r in jobs.flagged_ring_alerts(spark, folder).collect()}
    assert alerts == {k: (len(rings[k]), len(v), sum(r["amount"] for r in v), min(r["us"] for r in v), max(r["us"] for r in v))
                      for k, v in expected.items()}


def test_ring_tables(spark, folder, ledger, rings):
    spend = defaultdict(Decimal)
    for r in ledger:
        spend[r["user_id"]] += r["amount"]
    summary = {r.ring_id: (r.ring_size, r.ring_volume, r.members) for r in jobs.ring_summary(spark, folder).collect()}
    assert summary == {k: (len(v), sum(spend[u] for u in v), v) for k, v in rings.items()}
    held = defaultdict(set)
    for r in ledger:
        for kind in ("device_id", "ip_address"):
            if r[kind] is not None:
                held[r["user_id"]].add((kind, r[kind]))
    pairs = {(r.ring_id, r.user_a, r.user_b): r.directly_linked for r in jobs.ring_member_pairs(spark, folder).collect()}
    assert pairs == {(k, a, b): bool(held[a] & held[b]) for k, v in rings.items() for a, b in combinations(v, 2)}
    tagged = jobs.ring_transactions(spark, folder).collect()
    ring_of = {u: ring for ring, members in rings.items() for u in members}
    assert {(r.transaction_id, _us(r.created_at), r.ring_id) for r in tagged} == {
        (r["id"], r["us"], ring_of[r["user_id"]]) for r in ledger if r["user_id"] in ring_of}
    cards = [("card", c.last_four, c.user_id) for c in load(spark, folder, "cards").collect() if c.user_id is not None]
    uses = [(kind, r[kind], r["user_id"]) for r in ledger for kind in ("device_id", "ip_address")]
    wide = defaultdict(list)
    for r in jobs.rings_with_card_links(spark, folder).collect():
        wide[r.ring_id].append(r.user_id)
    assert {k: sorted(v) for k, v in wide.items()} == ring_groups(uses + cards)


@pytest.mark.parametrize("busy_users", [1, 4, 100])
def test_users_with_many_common_values_are_one_pair(spark, busy_users):
    held = [("ip", f"v{v}", u) for u in range(40) for v in (u % 2, 2 + u % 3, 5 + u // 3, 20 + u // 4)]
    uses = spark.createDataFrame([*held, ("ip", "v0", None), ("device", "v0", 1)], "kind string, value string, user_id long")
    got = [tuple(r) for r in ordered_pairs(uses, busy_users).collect()]
    expected = {(a, b) for _, v, a in held for _, w, b in held if v == w and a != b}
    assert len(got) == len(expected) and set(got) == expected


def test_user_profiles(spark, folder, ledger, rings):
    ring_of = {u: ring for ring, members in rings.items() for u in members}
    homes = {r.id: r.home_country for r in load(spark, folder, "users").collect()}
    by_user = defaultdict(list)
    for r in ledger:
        by_user[r["user_id"]].append(r)
    expected = {u: (homes.get(u), len(v), sum(r["amount"] for r in v), sum(bool(r["flagged"]) for r in v),
                    max((r["composite_score"] for r in v if r["composite_score"] is not None), default=None),
                    min(r["us"] for r in v), max(r["us"] for r in v), ring_of.get(u)) for u, v in by_user.items()}
    got = {r.user_id: (r.home_country, r.payments, r.total_amount, r.flagged_count, r.max_composite, _us(r.first_at), _us(r.last_at), r.ring_id)
           for r in jobs.user_risk_profile(spark, folder).collect()}
    assert got == expected


def test_dashboard_is_newest_first(spark, folder, ledger):
    rows = jobs.dashboard_metrics(spark, folder).collect()
    order = [(-_us(r.transaction_hour), r.merchant_category, r.country) for r in rows]
    assert order == sorted(order) and sum(r.transaction_count for r in rows) == len(ledger)
    assert sum(r.flagged_count for r in rows) == sum(bool(r["flagged"]) for r in ledger)


def test_latest_feed_scores_the_last_payments_only(spark, folder):
    feed = jobs.feed_payload(spark, folder)
    expected = {(r.transaction_id, r.created_at): r.payload for r in feed.collect()}
    got = jobs.latest_feed(spark, folder, 7).collect()
    order = [(r.created_at, r.seq) for r in got]
    assert order == sorted(order, reverse=True) and len(got) == 7
    assert all(r.payload == expected[r.transaction_id, r.created_at] for r in got)
    assert min(r.created_at for r in got) >= sorted(t for _, t in expected)[-7]


def test_stored_scores_and_backfill(spark, folder, ledger):
    scored = {(r["id"], r["us"]): tuple(r[c] for c in SCORES) for r in ledger}
    got = jobs.transactions_with_scores(spark, folder).collect()
    assert len(got) == len(ledger)
    assert all(tuple(r[c] for c in SCORES) == scored[r.transaction_id, _us(r.created_at)] or scored[r.transaction_id, _us(r.created_at)][3] is None
               for r in got)

    tables = {n: load(spark, folder, n) for n in ("transactions", "users", "cards", "devices")}
    known = {n: {r.id for r in tables[n].select("id").collect()} for n in ("users", "cards", "devices")}
    valid = {r.id for r in jobs.validate_rows(spark, folder).where("accepted").select("id").collect()}
    rows = [r for r in tables["transactions"].dropDuplicates(["id", "created_at"]).collect()
            if r.id in valid and r.user_id in known["users"] and r.card_id in known["cards"] and r.device_id in known["devices"]]
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = {r.transaction_id: tuple(r[c] for c in SCORES) for r in jobs.backfill_ledger(spark, folder, where).collect()}
    model = sorted(model_rows(spark.createDataFrame(rows, tables["transactions"].schema)), key=lambda r: (r["us"], r["seq"]))
    homes = {r.id: r.home_country for r in tables["users"].collect()}
    again = {i: tuple(s[c] for c in SCORES) for (i, _), s in score_rows(model, homes).items() if s["composite_score"] is not None}
    assert stored == again
    rejected = spark.read.parquet(f"{where}/rejected_transactions")
    assert rejected.count() == len(ledger) - len(rows) and rejected.where("error_count = 0 or accepted").isEmpty()


def test_backfill_counts_payments_of_one_id_once_each(spark):
    rows = [tx_row(1, 5, timedelta(hours=h), seq=h) for h in (1, 2, 2)]
    users = users_frame(spark, {5: "USA"})
    cards = spark.createDataFrame([(5, 5, "1234", "VISA")], "id long, user_id long, last_four string, issuer string")
    devices = spark.createDataFrame([("dev_own_5",)], "id string")
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    backfill_ledger(tx_frame(spark, rows), users, cards, devices, where)
    assert [r.transaction_count for r in spark.read.parquet(f"{where}/risk_dashboard").collect()] == [1, 1]


def test_rows_are_validated_by_every_rule(spark, folder):
    limits = schemas.LENGTH_LIMITS["transactions"]
    got = {(r.id, r.created_at, r.seq): (r.accepted, r.error_count) for r in jobs.validate_rows(spark, folder).collect()}
    for r in load(spark, folder, "transactions").collect():
        errors = sum(r[c] is None for c in schemas.REQUIRED["transactions"])
        errors += sum(r[c] is not None and len(r[c]) > n for c, n in limits.items())
        errors += r.id is not None and not re.fullmatch(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r.id)
        assert got[r.id, r.created_at, r.seq] == (errors == 0, errors)


def test_bands_change_at_their_limits(spark):
    scores = spark.createDataFrame([(Decimal(x),) for x in ("0.00", "0.29", "0.30", "0.74", "0.75", "1.00")], "s decimal(5,2)")
    bands = [r[0] for r in scores.select(risk_band(F.col("s"), DEFAULT_CONFIG)).collect()]
    assert bands == ["safe", "safe", "suspect", "suspect", "fraud", "fraud"]
