"""Decontamination against a plain search of every window; the texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm.decontamination import find_contamination, remove_contamination

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, benchmark in items:
        w = words(benchmark)
        for i in range(max(len(w) - window + 1, 1)) if w else ():
            part = w[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(own), hit, sorted(x for x in found if x is not None)


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice("alpha Beta gamma delta étude Øre 42 x-ray".split()) for _ in range(n))
    items = [(i, text(14)) for i in range(6)] + [(6, "Only three WORDS."), (7, ""), (8, None), (9, "... !"), (10, items_twice := text(12)),
             (11, items_twice), (None, "an item without any number at all but with many words inside"), (12, "once"), (12, "twice over")]
    docs = [text(50) for _ in range(5)]
    docs += [f"{text(20)}. {items[k][1].upper() if k == 1 else items[k][1]}; {text(9)}!" for k in range(6)]
    docs += [None, "", "  ", "only, three\nwords", "only three", "ONCE", "Étude étude", items_twice, f"({items_twice} {items_twice})",
             items[12][1] + " tail", " ".join(items[0][1].split()[:9]), ("once " * 30_000) + text(10_000)]
    return items, docs


def test_equals_a_plain_search(spark, make_docs, cases):
    items, docs = cases
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1_000_000, 7):
        rows = {r["doc_id"]: r for r in find_contamination(make_docs(enumerate(docs)), benchmark, broadcast_windows=limit).collect()}
        assert len(rows) == len(docs)
        for i, text in enumerate(docs):
            n, hit, found = expected(text, items)
            assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (n, len(hit), found), text and text[:80]


def test_removes_spans_and_documents(spark, make_docs, cases):
    items, docs = cases
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    given = make_docs(enumerate(docs)).selectExpr("*", "'x' as hits", "1 as parts", "2 as text_hash")
    cleaned = remove_contamination(given, benchmark)
    assert cleaned.columns == given.columns
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    for i, text in enumerate(docs):
        n, hit, _ = expected(text, items)
        if len(hit) > n / 2:
            assert i not in got
        elif not hit:
            assert got[i] == text
        else:
            parts = re.findall(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*" + WORD, text)
            end = text[sum(map(len, parts)):]
            assert got[i] == "".join(p for k, p in enumerate(parts) if k not in hit) + end


def test_odd_tables(spark, make_docs):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(None, passage), (None, passage), (None, "other"), (1, passage), (1, "other"), (2, passage), (2, passage)]
    found = find_contamination(make_docs(rows), benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"]) for r in found) == [(0, 0), (0, 10), (0, 10), (1, 0), (1, 10), (2, 10), (2, 10)]
    assert remove_contamination(make_docs(rows), benchmark).count() == 2
    assert find_contamination(make_docs([]), benchmark).count() == 0
    nothing = find_contamination(make_docs(rows), benchmark.where("false")).collect()
    assert len(nothing) == len(rows) and not any(r["n_hit"] for r in nothing)
