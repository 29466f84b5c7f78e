"""Find benchmark passages in training documents and remove them.

Each benchmark item is cut into windows of consecutive words.  The hashes of
all windows are broadcast, the windows of every document are looked up in them,
and each hit is verified word by word.  Everything runs as DataFrame
expressions.  A benchmark too large for one broadcast is looked up in blocks.

A word is a run of digits, letters and characters beyond ASCII, with A-Z in
lower case; all else separates words.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: Characters between words, for use inside a pattern's brackets.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: What names a document for the joins: its text as well, since ids can be null or repeated.
ROW = ("doc_id", "text_hash")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SEPARATORS}]+"), "")


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``key, words, items``: each distinct window, its hash and the sorted ids of the items that hold it.

    An item shorter than ``window`` words is one window; one without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (benchmark.select("item_id", _words(_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(window)).alias("words"))
            .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
            .select(_key([F.get("words", F.lit(k)) for k in range(window)]).alias("key"), "words", "items"))


def _key(words: list[Column]) -> Column:
    """Hash of some words; missing ones at the end don't count."""
    return F.xxhash64(*words)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int, broadcast_windows: int) -> DataFrame:
    """``doc_id, text_hash, hits, items``: the documents that hold windows of the benchmark.

    ``hits`` are the sorted positions of the words inside such windows, from 0.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    lengths = sorted(r[0] for r in windows.groupBy(F.size("words")).count().collect())  # at most ``window`` values
    blocks = -(-windows.count() // broadcast_windows)
    words = _identified(docs).select(*ROW, _words(_lower(F.col("text"))).alias("text_words"))
    at = words.select("*", F.posexplode_outer("text_words").alias("at", "word"))  # inner ones would cut the text twice
    keys = [_key([F.get("text_words", F.col("at") + k) for k in range(n)]) for n in lengths]
    at = at.select(*ROW, "text_words", "at", F.explode(F.array(*keys) if keys else F.array().cast("array<long>")).alias("key"))
    found = []
    for block in range(max(blocks, 1)):
        part = windows.where(F.pmod("key", F.lit(max(blocks, 1))) == block)
        hits = (at.join(F.broadcast(part), "key")
                .where(F.slice("text_words", F.col("at") + 1, F.size("words")) == F.col("words"))
                .groupBy(*ROW).agg(F.collect_set(F.struct("at", F.size("words").alias("length"))).alias("found"),
                                   F.collect_set("items").alias("items")))
        found.append(stored(hits, "benchmark_hits"))
    spans = F.flatten(F.collect_list("found"))
    positions = F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    return reduce(DataFrame.unionByName, found).groupBy(*ROW).agg(
        F.sort_array(F.array_distinct(positions)).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.md5(F.coalesce("text", F.lit(""))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       broadcast_windows: int = 1_000_000) -> DataFrame:
    """Judge every row of ``docs``: ``doc_id, n_words, n_hit, items``.

    ``benchmark`` has ``item_id, text``.  ``n_hit`` counts the words that lie in
    any occurrence of a window of ``window`` benchmark words (or of a whole
    shorter item); ``items`` are the sorted distinct ids of the items found.
    Null and empty texts have no words.  Repeated rows stay repeated.  An item
    without id marks words but is not listed.  At most ``broadcast_windows``
    windows are broadcast at a time.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    n_words = F.size(_words(F.col("text"))).cast("long").alias("n_words")
    return _with_hits(_identified(docs).select(*ROW, n_words), docs, benchmark, window, broadcast_windows).select(
        "doc_id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def _with_hits(rows: DataFrame, docs: DataFrame, benchmark: DataFrame, window: int, broadcast_windows: int) -> DataFrame:
    """Add the columns ``hits`` and ``items`` to rows that hold the columns of ``ROW``; null where there are none."""
    hits = benchmark_hits(docs, benchmark, window, broadcast_windows).toDF("hit_id", "hit_hash", "hits", "items")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return rows.join(hits, same, "left").withColumn("hits", F.when(F.col("hit_hash").isNotNull(), F.col("hits")))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5, window: int = 10,
                         broadcast_windows: int = 1_000_000) -> DataFrame:
    """``docs`` without benchmark passages; the columns stay as they are.

    A document loses the words inside windows of the benchmark, each with the
    separators before it.  Where more than ``max_hit_share`` of its words are
    such, the whole document goes.  All other texts stay unchanged.
    """
    whole = _identified(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    found = _with_hits(whole, docs.select("doc_id", "text"), benchmark, window, broadcast_windows)
    # a text is its words, each with the separators before it, and the separators at the end
    parts = F.regexp_extract_all("text", F.lit(f"[{SEPARATORS}]*[^{SEPARATORS}]+"), F.lit(0))
    before, after = F.concat(F.array(F.lit(-1)), "hits"), F.concat("hits", F.array(F.size("parts")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice("parts", a + 2, b - a - 1)))
    end = F.regexp_extract("text", f"[{SEPARATORS}]*$", 0)
    found = found.withColumn("parts", F.when(F.col("hits").isNotNull(), parts))
    text = F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), end))
    return (found.where(F.col("hits").isNull() | (F.size("hits") <= max_hit_share * F.size("parts")))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
