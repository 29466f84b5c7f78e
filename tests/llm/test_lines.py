"""Line deduplication against a plain count over all lines; the texts are made up."""

from __future__ import annotations

from collections import defaultdict

from riskloom.llm.lines import dedup_lines, drop_repeated_lines

SHARED = "The Same Line With Enough Letters"
DOCS = [
    (1, f"first\n{SHARED}\nlast"), (2, f"  {SHARED.lower()}\t\n{SHARED}"), (3, f"x\n{SHARED.upper()}\r\nown line that stays as it is"),
    (4, "short\nshort"), (5, "short"), (6, "short"), (7, None), (8, ""), (9, "\n\n"),
    (10, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀ"), (11, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀ"), (12, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀ"),
    (13, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÉ"), (14, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÉ"), (15, "ÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÀÉ"),
    (16, "held by two documents only\n" * 5000), (17, "held by two documents only"), (None, SHARED),
]


def expected(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_a_plain_count(make_docs):
    got = [tuple(r) for r in dedup_lines(make_docs(DOCS)).collect()]
    assert sorted(got, key=str) == expected(DOCS)


def test_keeps_other_columns_and_empty_tables(make_docs):
    docs = make_docs(DOCS).selectExpr("*", "doc_id as key", "lang as _n", "1 as n_lines")
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs).count() == len(DOCS)
    assert dedup_lines(make_docs([])).count() == 0
