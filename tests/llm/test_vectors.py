"""Linked embeddings against the cosine of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm.vectors import near_duplicates, pairs_of_tiles

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, similarity=0.93):
    units = {}
    for i, v, label in rows:
        if i is not None and v and label is not None and None not in v:
            x = np.array(v, np.float32).astype(float)
            if np.isfinite(x).all() and x.any():
                units[i] = (label, x / np.linalg.norm(x))
    links = {i: {j for j in units if j != i and units[j][0] == units[i][0] and len(units[i][1]) == len(units[j][1]) and units[i][1] @ units[j][1] >= similarity} for i in units}
    root = {i: i for i, _, _ in rows}
    for _ in rows:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    return {i: (len(links.get(i, ())), root[i], i is not None and root[i] == i) for i, _, _ in rows}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    out = []
    for _ in range(60):
        centre = rng.normal(size=16)
        out += [(centre + rng.normal(size=16) * scale).tolist() for scale in (0, 0.05, 0.2, 0.3, 0.35, 0.4)]
    out += [out[0]] * 40 + [[0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, None, [], [1.0, 2.0]]
    out += [(rng.normal(size=size)).tolist() for size in (1, 2, 3) for _ in range(30)]
    return [(i, v, None if i % 50 == 49 else i // 6 % 2) for i, v in enumerate(out)]


def test_links_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "1 as node", "2 as cell")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(table, tile_rows=50).collect()}
    assert got == expected(rows)


def test_no_link_is_lost_where_few_directions_matter(spark):
    rng = np.random.default_rng(6)
    spread = np.arange(1, 17) ** -1.5
    vectors = (rng.normal(size=(1500, 16)) * spread).astype(np.float32).tolist()
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum(1) - 1
    got = {r["vec_id"]: r["n_links"] for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(enumerate(links.tolist()))


def test_vectors_are_sent_once_per_tile(spark):
    made = [("large", i, 1, [float(i), 1.0]) for i in range(900)] + [(f"small {i}", i, 1, [1.0, 2.0]) for i in range(50)]
    table = spark.createDataFrame(made, "space string, node long, copies long, vector array<float>")
    sent = pairs_of_tiles(table, 300).collect()
    assert len(sent) == 900 * 3 + 50
    tile = {}
    for r in sent:
        tile.setdefault((r["space"], r["node"]), set()).add(r["b"] if r["second"] else r["a"])
    assert all(len(own) == 1 for own in tile.values())


def test_odd_rows(spark):
    one = [1.0, 2.0, 3.0, 4.0]
    rows = near_duplicates(spark.createDataFrame([(None, one, 1), (3, one, 1), (4, one, 1), (5, one, None)], SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in rows) == [
        (0, 0, None, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicates(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 1
