"""Quality rules against plain counts; the texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm.quality import good_documents, quality_verdicts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    clean = lambda n: " ".join(rng.choice("water runs under the old bridge near our town while people walk home".split())
                               for _ in range(n))
    loud = lambda n: " ".join(w.upper() + "!!" for w in clean(n).split())
    docs = [clean(200) for _ in range(60)] + [loud(200) for _ in range(20)]
    docs += [None, "", " \n\t", "one", "one two", "a b c", "a b c a b c", "x " * 3000, "a\x0bb\x0cc\rd\x85e  f",
             "same line\nsame line\n \n \nsame line ", "# <b>|*$%&", "ab ab ab ab c d e f ab ab ab"]
    return dict(enumerate(docs))


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(set(windows)) > 1 or len(
        windows) > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_and_verdicts(spark, make_docs, texts):
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    rows = {r["doc_id"]: r for r in quality_verdicts(make_docs(texts.items()), trusted).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        r, want = rows[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    judged = {i: r.kept for i, r in rows.items() if not r.base_failed}
    assert judged and all(kept == (i < 60) for i, kept in judged.items())


def test_each_row_has_its_own_verdict(spark, make_docs, texts):
    good, junk = texts[0], "x " * 3000
    docs = make_docs([(1, good), (1, junk), (None, good), (None, junk), (2, good), (2, good)])
    kept = good_documents(docs, spark.createDataFrame([], "doc_id long"), max_repeat_percent=100)
    assert kept.columns == docs.columns and kept.count() == 6
    kept = good_documents(docs.withColumn("row", docs["lang"]), spark.createDataFrame([], "doc_id long"), max_repeat_percent=99)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, good), (1, good), (2, good), (2, good)]


def test_odd_rows(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long")
    docs = make_docs([(None, "a b"), (1, "a b"), (1, "a b")]).selectExpr("*", "'x' as words", "1 as bucket", "2 as row")
    rows = quality_verdicts(docs, none).collect()
    assert [(r["n_words"], r["score"], r["kept"]) for r in rows] == [(2, 0.0, False)] * 3
    assert quality_verdicts(make_docs([]), none).count() == 0
