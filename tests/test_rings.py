"""Rings: ring size as of arrival on random ledgers, components on long chains and hot addresses."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import _us, model_rows, tx_frame, tx_row, users_frame
from model import UnionFind, components, score_rows
from riskloom.operators.components import connected_components
from riskloom.operators.links import user_links
from riskloom.plans import rings as RG
from riskloom.plans import scoring as SC


def random_ledger(seed: int, n: int = 300, users: int = 60, values: int = 25):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        dev = f"d{rnd.randrange(values)}" if rnd.random() < 0.5 else None
        ip = f"i{rnd.randrange(values)}" if rnd.random() < 0.5 else None
        rows.append(tx_row(i, rnd.randrange(1, users + 1), timedelta(minutes=rnd.randrange(0, 5000)),
                           device=dev if dev else f"own{i}", ip=ip if ip else f"ownip{i}",
                           seq=rnd.randrange(10 ** 9)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ring_size_as_of_matches_union_find(spark, seed):
    tx = tx_frame(spark, random_ledger(seed))
    rows = sorted(model_rows(tx), key=lambda r: (r["us"], r["seq"]))
    model = score_rows(rows, {})
    got = SC.ring_size_as_of(tx).collect()
    bad = [(r.transaction_id, r.ring_size, model[(r.transaction_id, _us(r.created_at))]["ring_size"])
           for r in got if r.ring_size != model[(r.transaction_id, _us(r.created_at))]["ring_size"]]
    assert not bad, bad[:10]


@pytest.mark.parametrize("seed", [4, 5])
def test_components_match_union_find(spark, seed):
    tx = tx_frame(spark, random_ledger(seed, values=40))
    pairs = [(r.user_a, r.user_b) for r in user_links(tx).collect()]
    want = components(pairs)
    got = {r.user_id: r.component for r in RG.user_components(tx).collect()}
    assert got == want


def test_long_chain_converges(spark):
    n = 400
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "src long, dst long")
    got = connected_components(edges).agg(F.countDistinct("component"), F.count("*"), F.max("component")).first()
    assert tuple(got) == (1, n, 1)


def test_hot_address_forms_one_ring(spark):
    rows = [tx_row(i, i, timedelta(seconds=i), ip="100.64.12.7") for i in range(1, 301)]
    rows += [tx_row(1000 + i, 500 + i, timedelta(seconds=i), device="pair") for i in range(2)]
    rings = RG.detect_rings(tx_frame(spark, rows)).groupBy("ring_id", "ring_size").count().collect()
    assert sorted((r.ring_id, r.ring_size, r["count"]) for r in rings) == [("ring_1", 300, 300),
                                                                          ("ring_500", 2, 2)]


def test_detect_rings_sorts_ring_ids_as_text(spark):
    rows = [tx_row(1, 2, timedelta(0), device="a"), tx_row(2, 3, timedelta(0), device="a"),
            tx_row(3, 10, timedelta(0), device="b"), tx_row(4, 11, timedelta(0), device="b")]
    got = [(r.ring_id, r.user_id) for r in RG.detect_rings(tx_frame(spark, rows)).collect()]
    assert got == [("ring_10", 10), ("ring_10", 11), ("ring_2", 2), ("ring_2", 3)]


def test_user_ring_gives_nulls_outside_rings(spark):
    rows = [tx_row(1, 1, timedelta(0), device="a"), tx_row(2, 2, timedelta(0), device="a"),
            tx_row(3, 3, timedelta(0))]
    users = users_frame(spark, {1: "USA", 2: "USA", 3: "USA", 4: "USA"})
    got = {r.user_id: r.ring_id for r in RG.user_ring(tx_frame(spark, rows), users).collect()}
    assert got == {1: "ring_1", 2: "ring_1", 3: None, 4: None}


def replayed_growth(rows):
    """Which payments join two groups, by a union-find over the payments in arrival order."""
    groups, first, out = UnionFind(), {}, set()
    for r in sorted(rows, key=lambda r: (r["us"], r["seq"])):
        before = {}
        for kind, column in (("device", "device_id"), ("ip", "ip_address")):
            hub = first.setdefault((kind, r[column]), r["user_id"]) if r[column] is not None else r["user_id"]
            if groups.find(hub) != groups.find(r["user_id"]):
                before[kind] = hub
        for kind, hub in before.items():
            out.add((r["id"], r["us"], kind, r["user_id"], hub))
        for hub in before.values():
            groups.union(hub, r["user_id"])
    return out


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_ring_growth_equals_a_replay(spark, seed):
    rows = random_ledger(seed, values=30)
    rows += [tx_row(1000 + k, 100 + k % 9, timedelta(minutes=k), device=f"d{k % 4}", ip=f"i{k % 4}", seq=k) for k in range(40)]
    tx = tx_frame(spark, rows + rows[:20])
    got = RG.ring_growth_by_attribute(tx).collect()
    assert {(r.transaction_id, _us(r.created_at), r.kind, r.user_id, r.linked_user_id) for r in got} == replayed_growth(model_rows(tx))
    assert len(got) == len({(r.transaction_id, r.kind) for r in got})
    rings = {r.user_id: r.ring_id for r in RG.detect_rings(tx).collect()}
    scores = {r.transaction_id: r.ring_score for r in SC.ring_score(tx).collect()}
    assert {r.ring_id for r in got} == set(rings.values())
    assert all(r.ring_id == rings[r.user_id] and r.ring_score == scores[r.transaction_id] for r in got)


def test_rings_of_some_users_read_nothing_else(spark):
    tx = tx_frame(spark, random_ledger(9, values=60))
    rings = {r.user_id: tuple(r) for r in RG.detect_rings(tx).select("user_id", "ring_id", "ring_size", "ring_volume").collect()}
    asked = [*list(rings)[:2], max(rings) + 1000]
    got = {r.user_id: tuple(r) for r in RG.rings_of_users(tx, asked + asked[:1]).collect()}
    assert got == {u: rings.get(u, (u, None, None, None)) for u in asked}
    reached = {r.user_id for r in RG.users_within_reach(tx, spark.createDataFrame([(asked[0],)], "user_id long")).collect()}
    assert reached == {u for u, r in rings.items() if r[1] == rings[asked[0]][1]}
