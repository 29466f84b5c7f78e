"""The whole corpus pipeline against its steps done by hand on a few documents; all texts are made up."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.session import new_run_dir

SHARED = "this line stands at the end of several documents"


def test_what_the_stages_keep_is_packed_whole(spark, make_docs, tokenizer_dir):
    rng = random.Random(3)
    words = "river stone quiet harbour lantern meadow copper winter orchard signal paper thunder candle bridge velvet anchor".split()
    text = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    docs = {i: text(rng.randrange(80, 6000 if i == 5 else 300)) for i in range(30)}
    for i in (3, 8, 12, 20):
        docs[i] += "\n" + SHARED
    kept = {i: t if i == 20 else t.removesuffix("\n" + SHARED) for i, t in docs.items()}
    docs |= {100: docs[1], 200: "x " * 3000, 201: "too short", 202: None}
    folder = new_run_dir(spark, "pipeline_input")
    make_docs(docs.items()).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 30, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    found = {}
    for r in pieces:
        assert r["start"] == len(found.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    copies = found.keys() & {1, 100}
    assert len(copies) == 1 and found.keys() - copies == kept.keys() - {1}
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    for i, ids in found.items():
        expected = tokenizer.encode(kept.get(i, docs[1]), add_special_tokens=False).ids + [2]
        assert ids == b"".join(x.to_bytes(4, "little") for x in expected)
    for number in {r["sequence_id"] for r in pieces}:
        spans = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == number)
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(n for _, n in spans) <= 4096
