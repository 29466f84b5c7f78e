"""Packing: every id in exactly one place, sequences within their limit and nearly full; the texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import fill_patterns, pack


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    lengths = [int(rng.lognormvariate(5, 1)) for _ in range(400)] + [9000, 4095, 4096, 8191]
    return dict(enumerate([" ".join(rng.choices(["red", "houses", "12", "élan", "..."], k=n)) for n in lengths] + [None, ""]))


def test_pieces_rebuild_every_document(make_docs, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = pack(make_docs(texts.items()), path).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    used = 0
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        used += end
    assert sorted(places) == list(range(len(places)))
    assert used / (4096 * len(places)) > 0.97


def test_odd_rows(make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = pack(make_docs([(1, "a b"), (1, "a b"), (None, "c")]).selectExpr("*", "1 as size", "2 as rank"), path).collect()
    assert sorted((r["length"], r["sequence_id"], r["offset"]) for r in rows) in (
        [(2, 0, 0), (3, 0, 2), (3, 0, 5)], [(2, 0, 3), (3, 0, 0), (3, 0, 5)], [(2, 0, 6), (3, 0, 0), (3, 0, 3)])
    assert pack(make_docs([]), path).count() == 0


def first_fit(pieces, room):
    """Sequences that first-fit decreasing needs."""
    free = []
    for size in sorted(pieces.tolist(), reverse=True):
        k = next((k for k, left in enumerate(free) if left >= size), None)
        if k is None:
            free.append(room - size)
        else:
            free[k] -= size
    return len(free)


def test_patterns_fit_and_cover_the_demand():
    rng = np.random.default_rng(1)
    for room in (10, 64, 256):
        sizes = np.unique(rng.integers(1, room + 1, 40))
        demand = rng.integers(1, 60, len(sizes))
        patterns = fill_patterns(sizes, demand, room)
        assert all(p @ sizes <= room for p, _ in patterns)
        assert (sum(p * n for p, n in patterns) == demand).all()
        assert sum(n for _, n in patterns) <= first_fit(np.repeat(sizes, demand), room) + 1
