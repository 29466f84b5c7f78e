"""SimHash groups against all pairs of fingerprints; the texts are made up."""

from __future__ import annotations

import random

import pytest
import xxhash

from riskloom.llm.simhash import drop_near_duplicates, fingerprint, linked_fingerprints, simhash_groups


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=2):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choice("red Green blue tree house river stone cloud É x1".split()) for _ in range(n))
            for n in (1, 2, 3, 40, 400, 900)]
    near = [b + " end" for b in base] + [b.upper() for b in base] + [b.replace(" ", "\n\t") for b in base]
    return dict(enumerate(base + near + base + [None, "", "  \n"]))


def test_fingerprint_equals_the_definition(texts):
    assert [fingerprint(t) for t in texts.values()] == [plain_fingerprint(t) for t in texts.values()]


def test_groups_equal_all_pairs(make_docs, texts):
    got = {r["doc_id"]: r["component_id"] for r in simhash_groups(make_docs(texts.items())).collect()}
    assert got == groups({i: fingerprint(t) for i, t in texts.items()})


def test_small_tiles_lose_no_link(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    bits = list({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(25)} | {0, 2**64 - 1})
    rows = [(b - 2**64 if b >= 2**63 else b, i) for i, b in enumerate(bits)]
    edges = linked_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"), 2, tile_rows=4).collect()
    root = {i: i for i in range(len(bits))}
    for _ in bits:
        for e in edges:
            root[e.src] = root[e.dst] = min(root[e.src], root[e.dst])
    assert root == groups(dict(enumerate(bits)))


def test_drop_keeps_one_of_each_group(make_docs, texts):
    docs = make_docs(texts.items()).selectExpr("*", "1 as node", "2 as component")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups({i: fingerprint(t) for i, t in texts.items()}).values())


def test_drop_keeps_one_row_among_repeated_and_unnamed_ones(make_docs):
    same, other = "a b c d", "quite another text with words of its own"
    rows = [(5, same), (5, same), (7, same), (None, same), (None, other), (None, other), (9, None), (9, None)]
    kept = drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, other), (5, same), (9, "")]


def test_odd_rows(make_docs):
    rows = simhash_groups(make_docs([(None, "a b c d"), (5, "a b c d"), (5, "a b c d")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 5), (5, 5), (5, 5)]
    assert simhash_groups(make_docs([])).count() == 0
