"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint sums the hashes of a text's word shingles bit by bit.  Documents
whose fingerprints differ in at most ``radius`` bits are linked.  Equal
fingerprints are merged first.  The rest are sorted into cells by the bit
counts of their two halves: fingerprints within the radius lie in cells whose
counts differ by no more than the radius in sum, so all other pairs of cells
are skipped.  Cells are cut into tiles of bounded size, and each task compares
one pair of tiles by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.llm.local_components import LocalComponents
from riskloom.operators.components import connected_components


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, starts = b" ".join(words), [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 65536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[lo:lo + 65536], stops[lo:lo + 65536])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long), one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (b.columns for b in batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": ids, "fingerprint": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _half_counts(bits: Column) -> tuple[Column, Column]:
    low = bits.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.bit_count(F.shiftrightunsigned(bits, 32)), F.bit_count(low)


def _compare(radius: int, block: int = 256):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        bits, left = group["fingerprint"].to_numpy().view(np.uint64), group["on_left"].to_numpy()
        rows, cols = np.flatnonzero(left), np.flatnonzero(~left)
        if group["same_tile"].iat[0]:
            cols = rows
        found = LocalComponents(len(group))
        for lo in range(0, len(rows), block):
            part = rows[lo:lo + block]
            i, j = np.nonzero(np.bitwise_count(bits[part, None] ^ bits[None, cols]) <= radius)
            found.add(part[i], cols[j])
        child, root = found.edges()
        node = group["node"].to_numpy()
        return pd.DataFrame({"src": node[child], "dst": node[root]})

    return run


def linked_fingerprints(distinct: DataFrame, radius: int, tile_rows: int = 8192) -> DataFrame:
    """Edges ``src, dst`` that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``distinct`` has ``fingerprint, node`` with no fingerprint twice.
    """
    spark = distinct.sparkSession
    high, low = _half_counts(F.col("fingerprint"))
    cells = distinct.withColumn("cell", high * 64 + low)
    # at most 33 x 33 cells, whatever the number of rows
    tiles = {r["cell"]: -(-r["count"] // tile_rows) for r in cells.groupBy("cell").count().collect()}
    near = []
    for a in tiles:
        for b in tiles:
            if abs(a // 64 - b // 64) + abs(a % 64 - b % 64) <= radius:
                near.append((a, min(a, b) * 4096 + max(a, b), a <= b, a == b, tiles[b], tiles[a]))
    plan = spark.createDataFrame(near, "cell int, cells int, first boolean, same boolean, others int, own int")
    own, other = F.col("tile"), F.col("other")
    dealt = (cells.join(F.broadcast(plan), "cell")
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("own")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
             .withColumn("on_left", F.when(F.col("same"), own <= other).otherwise(F.col("first")))
             .select("cells", F.when(F.col("on_left"), own).otherwise(other).alias("left_tile"),
                     F.when(F.col("on_left"), other).otherwise(own).alias("right_tile"),
                     "on_left", (F.col("same") & (own == other)).alias("same_tile"), "fingerprint", "node"))
    return dealt.groupBy("cells", "left_tile", "right_tile").applyInPandas(_compare(radius), "src long, dst long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the document's own included.  A null or empty text has fingerprint zero and
    is linked like any other.  A row without doc_id joins the group of its
    fingerprint but never names it; repeated rows stay repeated.  Other columns
    of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    named = _with_component(distinct, radius).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_component(distinct: DataFrame, radius: int) -> DataFrame:
    """Add ``component``, the smallest node in reach; null for a node without links."""
    links = linked_fingerprints(distinct.where(F.col("node").isNotNull()).select("fingerprint", "node"), radius)
    groups = connected_components(links).select(F.col("user_id").alias("node"), "component")
    return distinct.join(groups, "node", "left")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row of each group, one with the smallest doc_id; all columns stay.

    Rows are told apart by a key of their own, so repeated rows and rows
    without doc_id count as copies like any other.
    """
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    # stored with their keys, which another run of the same plan could deal out differently
    rows = stored(docs.select(F.struct(*docs.columns).alias("row"), prints("text").alias("fingerprint"))
                  .withColumn("key", F.monotonically_increasing_id()), "keyed_documents")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key"))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("first")).withColumn("node", F.col("first.key")), "distinct_fingerprints")
    kept = (_with_component(distinct, radius).groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
            .select("first.key"))
    return rows.join(kept, "key", "left_semi").select("row.*")
