"""Line-level deduplication across documents.

Every text is split into lines.  A line's key is the line without white space
at its ends and with A-Z in lower case.  Keys are hashed to 128 bits, the
distinct documents of each hash are counted, and a line held by too many
documents goes from all of them but the one with the largest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line's key, or None where the key is too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, key``: the distinct line hashes of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (b.columns for b in batches):
            found = [(i, k) for i, text in zip(ids.to_pylist(), texts.to_pylist())
                     for k in {_key(x, min_chars) for x in text.encode().split(b"\n")} if k]
            yield pa.record_batch({"doc_id": pa.array([i for i, _ in found], pa.int64()),
                                   "key": pa.array([k for _, k in found], pa.binary())})

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    return texts.mapInArrow(run, "doc_id long, key binary")


def _with_kept(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``docs`` with a column ``_kept``: the remaining text and the line counts."""
    keys = line_keys(docs, min_chars)
    shared = (keys.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("docs") >= min_docs).select("key", "keeper"))
    dropped = (keys.join(shared, "key").where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id").agg(F.collect_set("key").alias("_dropped")))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(whole: pa.Array, drops: pa.Array) -> pa.Array:
        texts, counts, lost = [], [], []
        for text, drop in zip(whole.to_pylist(), drops.to_pylist()):
            lines = (text or "").encode().split(b"\n")
            counts.append(len(lines))
            if drop is not None:
                drop = set(drop)
                lines = [x for x in lines if _key(x, min_chars) not in drop]
            lost.append(counts[-1] - len(lines))
            texts.append(b"\n".join(lines).decode())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(lost, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return docs.join(dropped, "doc_id", "left").withColumn("_kept", kept("text", "_dropped"))


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop repeated lines: ``doc_id, text, n_lines, n_dropped``, one row per row of ``docs``.

    A key of at least ``min_chars`` code points found in at least ``min_docs``
    documents loses all its lines except in the largest doc_id that holds it.
    The other lines keep their order.  ``n_lines`` counts the lines before.  A
    null text counts as one empty line and becomes empty.  A row without doc_id
    neither counts nor loses lines.  Other columns of ``docs`` are ignored.
    """
    kept = _with_kept(docs.select("doc_id", "text"), min_chars, min_docs)
    return kept.select("doc_id", "_kept.text", "_kept.n_lines", "_kept.n_dropped")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the shortened texts of :func:`dedup_lines`; all other columns stay."""
    kept = _with_kept(docs, min_chars, min_docs)
    return kept.select(*[F.col("_kept.text") if c == "text" else F.col(c) for c in docs.columns])
