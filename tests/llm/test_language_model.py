"""The language model: exact base scores, probabilities that sum to one, better than single words; made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.language_model import CONTEXTS, Totals, score, seat, sweeps


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    follows = {"the": ["Cat", "dog"], "cat": ["sleeps", "runs"], "dog": ["runs", "barks"], "runs": ["near", "."]}
    docs = []
    for _ in range(300):
        words = ["the"]
        while len(words) < 40:
            words.append(rng.choice(follows.get(words[-1].lower(), ["the", f"w{int(rng.paretovariate(0.8))}"])))
        docs.append(" ".join(words))
    return dict(enumerate(docs + [None, "", " \n", "never seen before" * 3, "the " * 4000]))


def test_scores(make_docs, texts):
    rows = {r["doc_id"]: r for r in score(make_docs(texts.items()).selectExpr("*", "1 as key", "2 as word"), bucket_tokens=3000).collect()}
    words = {i: [w for w in (t or "").lower().replace("\n", " ").split(" ") if w] + [None] for i, t in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i in texts if i not in held for w in words[i])
    total = sum(counts.values())
    for i, own in words.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i in held, len(own), total)
        assert r["n_known"] == sum(w in counts for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r["score"] < 0
    normal = [i for i in held if i < 300]
    assert sum(rows[i]["score"] for i in normal) > 0.8 * sum(rows[i]["base_score"] for i in normal)


def test_odd_rows(make_docs):
    rows = score(make_docs([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")])).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 3), (1, 3), (1, 3), (2, 2)]
    twice = [r for r in rows if r["doc_id"] == 1]
    assert twice[0] == twice[1]
    assert score(make_docs([])).count() == 0


def test_probabilities_of_a_context_sum_to_one():
    rng = np.random.default_rng(3)
    word, context = np.repeat(np.arange(50), 4), np.tile(np.arange(4), 50)
    customers = rng.integers(0, 30, 200) * rng.integers(0, 2, 200)
    known = np.bincount(word, customers) > 0
    tables, parent, count = np.bincount(context, customers**0.75, CONTEXTS), 50.0, np.bincount(context, customers, CONTEXTS)
    for _ in range(60):  # totals settle as the rounds go on
        totals = Totals(count, tables, int(known.sum()), parent)
        chance, tables, parent = sweeps(word, context, customers, totals, 0)
    unknown = float(totals.new_table()[0] * totals.single(np.zeros(1), np.zeros(1))[0] / (1 + count[0]))
    assert chance[(context == 0) & known[word]].sum() + unknown == pytest.approx(1, abs=0.05)


def test_tables_follow_the_chinese_restaurant():
    tables, _ = seat(np.full(20_000, 20), np.full(20_000, 2.0), 0.0, np.random.default_rng(1))
    assert tables.mean() == pytest.approx(sum(2 / (2 + i) for i in range(20)), rel=0.02)
    assert (seat(np.array([0, 1, 10**9]), np.ones(3), 0.5, np.random.default_rng(1))[0][:2] == [0, 1]).all()
