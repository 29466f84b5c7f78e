"""Scores after retirement equal those of the full ledger; references and serial numbers are gapless."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators.numbering import number_rows
from riskloom.operators.references import repair_references
from riskloom.sources.tables import load


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(7)
    got = number_rows(rows, [F.desc("x")], start=5).collect()
    assert sorted((r.number, r.x) for r in got) == [(5 + k, 999 - k) for k in range(1000)]
    assert number_rows(rows.where("x < 0"), [F.col("x")]).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_reference_resolves_after_repair(spark, data_root, folder):
    tx, users, cards = (load(spark, str(data_root / folder), t) for t in ("transactions", "users", "cards"))
    out = repair_references(tx, users, cards)
    payments = {(r.id, r.created_at): r for r in tx.collect()}.values()
    user_ids, card_rows = {r.id for r in users.collect()}, cards.collect()
    first, count = defaultdict(list), defaultdict(int)
    for r in payments:
        for entity, ref in (("user", r.user_id), ("card", r.card_id)):
            if ref is not None:
                first[entity, ref].append((r.created_at, r.seq, r.user_id))
                count[entity, ref] += 1
    missing = {("user", u) for u in {r.user_id for r in payments} | {c.user_id for c in card_rows} if u is not None and u not in user_ids}
    missing |= {("card", r.card_id) for r in payments if r.card_id is not None} - {("card", c.id) for c in card_rows}
    new = {}
    for entity, last in (("user", max(user_ids)), ("card", max(c.id for c in card_rows))):
        order = sorted((k for k in missing if k[0] == entity), key=lambda k: (k not in first, min(first[k])[0] if k in first else 0, k[1]))
        new |= {k: last + 1 + n for n, k in enumerate(order)}
    owner = {k: min(first[k])[2] for k in missing if k[0] == "card"}
    expected = {(*k, n, new.get(("user", owner[k]), owner[k]) if k in owner else None, count[k]) for k, n in new.items()}
    assert {(r.entity, r.old_id, r.new_id, r.owner_id, r.payments) for r in out["report"].collect()} == expected
    assert out["transactions"].count() == tx.count()
    for table, column, target in (("transactions", "user_id", "users"), ("cards", "user_id", "users"), ("transactions", "card_id", "cards")):
        named = out[table].where(F.col(column).isNotNull()).select(F.col(column).alias("id"))
        assert named.join(out[target], "id", "left_anti").isEmpty()
