"""Jobs checked against brute-force Python versions and against their stated laws."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from helpers import _us, model_rows, tx_frame, tx_row, users_frame
from model import score_rows
from riskloom import schemas
from riskloom.config import MICROS_PER_DAY
from riskloom.operators import dimensions as D
from riskloom.plans import reports as R
from riskloom.plans import scoring as SC
from riskloom.sources import ingest as I
from riskloom.sources.tables import load


def test_score_increment_sees_all_history_first(spark, odd_dir):
    tx = load(spark, odd_dir, "transactions")
    users = load(spark, odd_dir, "users")
    cut = int(tx.approxQuantile("seq", [0.7], 0.0)[0])
    rows = model_rows(tx.dropDuplicates(["id", "created_at"]))
    history = sorted([r for r in rows if r["seq"] <= cut], key=lambda r: (r["us"], r["seq"]))
    new = sorted([r for r in rows if r["seq"] > cut], key=lambda r: (r["us"], r["seq"]))
    model = score_rows(history + new, {r.id: r.home_country for r in users.collect()})
    got = SC.score_increment(tx, users, cut).collect()
    assert len(got) == len(new)
    for r in got:
        m = model[(r.transaction_id, _us(r.created_at))]
        assert (r.velocity_score, r.deviation_score, r.ring_score, r.composite_score, r.flagged) == (
            m["velocity_score"], m["deviation_score"], m["ring_score"], m["composite_score"], m["flagged"])


def test_score_increment_below_every_seq_equals_full_scoring(spark, small_dir):
    tx = load(spark, small_dir, "transactions")
    users = load(spark, small_dir, "users")
    low = tx.agg(F.min("seq")).first()[0] - 1
    a = sorted(SC.score_increment(tx, users, low).collect())
    b = sorted(SC.score_transactions(tx, users).collect())
    assert a == b


def test_score_increment_takes_only_near_history_into_windows(spark, monkeypatch):
    taken, events = [], SC.arrival_events
    monkeypatch.setattr(SC, "arrival_events", lambda rows, **how: taken.append(rows) or events(rows, **how))
    rows = [tx_row(1, 5, timedelta(days=-40)), tx_row(2, 5, timedelta(hours=-24)), tx_row(3, 5, timedelta())]
    SC.score_increment(tx_frame(spark, rows), users_frame(spark, {5: "USA"}), 2)
    assert sorted(r.seq for r in taken[0].collect()) == [2, 3]


def q2(x):
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_rescore_snapshot_uses_the_whole_history(spark, odd_dir):
    tx = load(spark, odd_dir, "transactions")
    users = load(spark, odd_dir, "users")
    homes = {r.id: r.home_country for r in users.collect()}
    rows = model_rows(tx.dropDuplicates(["id", "created_at"]))
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_id"]].append(r)
    got = {(r.transaction_id, _us(r.created_at)): r for r in SC.rescore_snapshot(tx, users).collect()}
    for u, mine in by_user.items():
        for r in mine:
            others = [o for o in mine if o is not r]
            t = r["us"]
            cnt = {w: [o["amount"] for o in mine if t - w <= o["us"] <= t]
                   for w in (600_000_000, 3_600_000_000, MICROS_PER_DAY)}
            s = sum((o["amount"] for o in others), Decimal(0))
            n = len(others)
            if n and s == 0:
                velocity = None
            else:
                base = s / n if n else Decimal(100)
                daily = Decimal(len(mine)) / max(Decimal(1), Decimal(t - min(o["us"] for o in mine)) / MICROS_PER_DAY)
                freq = (Decimal(len(cnt[600_000_000])) / 4 + Decimal(len(cnt[3_600_000_000])) / 10
                        + Decimal(len(cnt[MICROS_PER_DAY])) / max(3 * daily, Decimal(15)))
                vol = sum(cnt[3_600_000_000], Decimal(0)) / (5 * base)
                velocity = q2(min(Decimal(1), max(Decimal(0), Decimal("0.6") * freq + Decimal("0.4") * vol)))
            m = s / n if n else Decimal(0)
            sd = (sum(((o["amount"] - m) ** 2 for o in others), Decimal(0)) / (n - 1)).sqrt() if n >= 2 else 0
            a = r["amount"]
            z = abs(a - m) / sd if sd else (abs(a - m) / m if m > 0 else Decimal(0))
            home = homes.get(u)
            nc = all(o["country"] != r["country"] for o in others) and (home is None or r["country"] != home)
            ncat = all(o["merchant_category"] != r["merchant_category"] for o in others)
            dev = q2(Decimal("0.5") * min(Decimal(1), z / 3) + Decimal("0.3") * nc + Decimal("0.2") * ncat)
            g = got[(r["id"], t)]
            assert (g.velocity_score, g.deviation_score) == (velocity, dev), (r["id"], g, velocity, dev)


def test_ring_growth_never_goes_back(spark, odd_dir):
    timeline = SC.ring_growth_timeline(load(spark, odd_dir, "transactions")).collect()
    per_user = defaultdict(list)
    for r in timeline:
        per_user[r.user_id].append((r.size_reached, r.reached_at, r.reached_seq))
    for steps in per_user.values():
        steps.sort()
        assert [s[0] for s in steps] == list(range(2, 2 + len(steps)))
        assert all((a[1], a[2]) <= (b[1], b[2]) for a, b in zip(steps, steps[1:]))


def test_feed_round_trip_and_rollup_laws(spark, odd_dir):
    tx = load(spark, odd_dir, "transactions")
    users = load(spark, odd_dir, "users")
    scored = SC.scored_features(tx, users, carry=("merchant", "device_id", "ip_address")).cache()
    feed = R.feed_payload(scored, users)
    one = json.loads(feed.first().payload)
    assert len(one) == 15 and "user_name" in one
    assert len(one["created_at"].split(".")[1]) == len("000000Z")
    back = {r.transaction_id: r for r in R.score_breakdown(feed).collect()}
    for r in scored.collect():
        b = back[r.id]
        assert b.amount == r.amount and _us(b.created_at) == r.us
        assert b.composite_score == (r.composite_score if r.composite_score is not None else Decimal("0.00"))
        assert (b.band == "fraud") == bool(r.flagged)
    rollup = R.risk_dashboard(scored)
    assert rollup.agg(F.sum("transaction_count")).first()[0] == scored.count()
    cells = R.risk_heatmap(rollup, ["USA", "GBR"], ["retail", "food", "travel"])
    assert cells.count() == 6
    matrix = R.heatmap_matrix(cells, ["retail", "food", "travel"]).collect()
    totals = {r.country: r.transaction_count for r in cells.groupBy("country").agg(
        F.sum("transaction_count").alias("transaction_count")).collect()}
    for row in matrix:
        assert row.retail + row.food + row.travel == totals[row.country]
    latest = R.latest_feed(feed, 5).collect()
    newest = scored.orderBy(F.col("created_at").desc(), F.col("seq").desc()).limit(5).collect()
    assert [r.transaction_id for r in latest] == [r.id for r in newest]
    scored.unpersist()


def test_rollup_mean_rounds_half_up(spark):
    rows = [("retail", "USA", "2026-05-04 10:00:00", Decimal("1.00"), Decimal("0.12"), False),
            ("retail", "USA", "2026-05-04 10:30:00", Decimal("1.00"), Decimal("0.13"), False),
            ("retail", "USA", "2026-05-04 10:40:00", Decimal("1.00"), None, None)]
    df = spark.createDataFrame(rows, "merchant_category string, country string, created_at string, "
                                     "amount decimal(12,2), composite_score decimal(5,2), flagged boolean")
    df = df.withColumn("created_at", F.to_timestamp("created_at"))
    r = R.risk_dashboard(df).first()
    assert (r.transaction_count, r.flagged_count, r.avg_risk_score) == (3, 0, Decimal("0.13"))


def test_lookup_codes(spark):
    # Made-up ids and references for the test.
    scores = spark.createDataFrame(
        [("0f0e0d0c-0b0a-4908-8706-050403020100", Decimal("0.1"), Decimal("0.2"), Decimal("0"),
          Decimal("0.11"), False, None)], schemas.SCORES)
    refs = [(1, "0F0E0D0C-0B0A-4908-8706-050403020100"), (2, "urn:uuid:0f0e0d0c-0b0a-4908-8706-050403020100"),
            (3, "{0f0e0d0c0b0a49088706050403020100}"), (4, " 0f0e0d0c-0b0a-4908-8706-050403020100"),
            (5, "11111111-2222-4333-8444-555555555555"), (6, ""), (7, None), (8, "not-an-id")]
    lookups = spark.createDataFrame([(i, r, None) for i, r in refs], schemas.SCORE_LOOKUPS)
    got = {r.lookup_id: r.result_code for r in R.lookup_score(lookups, scores).collect()}
    assert got == {1: 200, 2: 200, 3: 200, 4: 400, 5: 404, 6: 400, 7: 400, 8: 400}


def test_ingest_parses_amounts_and_rejects_bad_bodies(spark):
    # Made-up request bodies, deliberately broken in several ways.
    bodies = {
        1: '{"user_id": 7, "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": "1.005", '
           '"merchant": "m", "merchant_category": "retail", "country": "USA"}',
        2: '{"user_id": "7", "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": 12.5, '
           '"merchant": "m", "merchant_category": "retail", "country": "usa", "status": "declined", "x": 1}',
        3: '{"user_id": 7, "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": "12", '
           '"merchant": "m", "merchant_category": "retail", "country": "USAA"}',
        4: '{"user_id": 8, "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": "12", '
           '"merchant": "m", "merchant_category": "retail", "country": "USA"}',
        5: '{"user_id": 7, "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": "1e10", '
           '"merchant": "m", "merchant_category": "retail", "country": "USA"}',
        6: '{"user_id": 7, "card_id": 70, "device_id": "d7", "ip_addr',
        7: '',
        8: '{"user_id": 7, "card_id": 70, "device_id": "d7", "ip_address": "10.0.0.7", "amount": "-3.5", '
           '"merchant": null, "merchant_category": "retail", "country": "USA"}',
    }
    reqs = spark.createDataFrame([(k, None, "api", v) for k, v in bodies.items()], schemas.PAYMENT_REQUESTS)
    reqs = reqs.withColumn("received_at", F.to_timestamp(F.lit("2026-06-01 12:00:00")))
    users = spark.createDataFrame([(7, "u", None, "USA", "low")], schemas.USERS)
    cards = spark.createDataFrame([(70, "0001", "Visa", 7)], schemas.CARDS)
    devices = spark.createDataFrame([("d7", "f" * 64, None)], schemas.DEVICES)
    checked = I.resolve_references(I.parse_requests(reqs), users, cards, devices)
    out = {r.request_id: r for r in I.request_results(checked).collect()}
    assert out[1].accepted and out[1].amount == Decimal("1.01") and out[1].status == "approved"
    assert out[2].accepted and out[2].amount == Decimal("12.50") and out[2].country == "usa"
    assert [k for k, r in sorted(out.items()) if not r.accepted] == [3, 4, 5, 6, 7, 8]
    assert all(r.user_id is None for r in out.values() if not r.accepted)
    ids = I.accepted_payments(checked).collect()
    assert all(len(r.id) == 36 for r in ids) and len({r.seq for r in ids}) == len(ids)


def greedy_devices(rows):
    ids, prints, kept = set(), set(), []
    for r in sorted(rows, key=lambda r: (r.first_seen, r.id, r.fingerprint)):
        if r.id in ids or r.fingerprint in prints:
            continue
        ids.add(r.id)
        prints.add(r.fingerprint)
        kept.append((r.id, r.fingerprint, r.first_seen))
    return sorted(kept)


def test_insert_if_absent_matches_sequential_loading(spark, odd_dir):
    devices = load(spark, odd_dir, "devices")
    extra = devices.limit(40).withColumn("first_seen", F.col("first_seen") + F.expr("INTERVAL 1 DAY"))
    chained = extra.withColumn("fingerprint", F.concat(F.col("fingerprint"), F.lit("x")))
    allrows = devices.unionByName(extra).unionByName(chained)
    inserted, skipped = D.insert_if_absent(allrows, ["id", "fingerprint"], ["first_seen", "id", "fingerprint"])
    got = sorted((r.id, r.fingerprint, r.first_seen) for r in inserted.collect())
    assert got == greedy_devices(allrows.collect())
    assert inserted.count() + skipped.count() == allrows.count()


def test_cascade_delete_counts(spark):
    users = spark.createDataFrame([(1, "a", None, "USA", "low"), (2, "b", None, "USA", "low")], schemas.USERS)
    cards = spark.createDataFrame([(10, "0001", "Visa", 1), (20, "0002", "Visa", 2)], schemas.CARDS)
    devices = spark.createDataFrame([("d1", "f1", None), ("d2", "f2", None), ("d3", "f3", None)], schemas.DEVICES)
    t = "2026-06-01 00:00:00"
    tx = spark.createDataFrame([
        ("a1", 1, 10, "d1", "ip", Decimal("1"), "m", "retail", "USA", None, "approved", 1),
        ("a2", 2, 10, "d2", "ip", Decimal("1"), "m", "retail", "USA", None, "approved", 2),
        ("a3", 2, 20, "d2", "ip", Decimal("1"), "m", "retail", "USA", None, "approved", 3),
        ("a4", 2, 20, "d3", "ip", Decimal("1"), "m", "retail", "USA", None, "approved", 4),
        ("a5", 2, None, "d2", "ip", Decimal("1"), "m", "retail", "USA", None, "approved", 5),
    ], schemas.TRANSACTIONS).withColumn("created_at", F.to_timestamp(F.lit(t)))
    reqs = spark.createDataFrame([(1, " USER ", "1", None), (2, "device", "d1", None), (3, "device", "d2", None),
                                  (4, "card", "99", None), (5, "card", "20", None)], schemas.ERASURE_REQUESTS)
    out = D.cascade_delete(reqs, users, cards, devices, tx)
    rep = {r.request_id: (r.status, r.users_removed, r.cards_removed, r.devices_removed, r.transactions_removed)
           for r in out["report"].collect()}
    assert rep[1] == ("applied", 1, 1, 0, 2)
    assert rep[2] == ("applied", 0, 0, 1, 0)
    assert rep[3] == ("refused", 0, 0, 0, 0)
    assert rep[4] == ("not_found", 0, 0, 0, 0)
    assert rep[5] == ("applied", 0, 1, 0, 2)
    assert sorted(r.id for r in out["transactions"].collect()) == ["a5"]
    assert sorted(r.id for r in out["devices"].collect()) == ["d2", "d3"]


def test_load_dimensions_accounts_for_every_row(spark, odd_dir):
    out = D.load_dimensions(load(spark, odd_dir, "users"), load(spark, odd_dir, "cards"),
                            load(spark, odd_dir, "devices"))
    for r in out["summary"].collect():
        assert r.rows_in == r.rows_loaded + r.rows_skipped + r.rows_rejected
    assert out["devices"].select("fingerprint").distinct().count() == out["devices"].count()
