"""Quality rules for documents, as DataFrame expressions only.

Base rules count words, symbols, repeated lines and words inside repeated
three-word windows.  The verdict on the rest compares two hashed n-gram
multinomials: one of trusted documents, one of the whole corpus.  A document's
score is the mean log ratio of its n-grams under the two, and every document
below a fixed threshold is rejected.  The n-grams are pairs of neighbouring
word endings, so words never seen before still carry evidence.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import WHITE_SPACE

SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str, instead: str = "") -> Column:
    return reduce(lambda c, x: F.replace(c, F.lit(x), F.lit(instead)), characters, text)


def _parts(text: Column) -> Column:
    """The text cut at every white space character; several in a row leave empty parts."""
    return F.split(_without(F.coalesce(text, F.lit("")), WHITE_SPACE[1:], " "), " ")


def _pairs(hashes: Column) -> Column:
    """Hash of each element with the next one; the last is hashed alone."""
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def base_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the columns n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    out = (docs.withColumn("parts", _parts(F.col("text"))).withColumn("lines", lines)
           .withColumn("words", F.array_remove("parts", ""))
           .withColumn("n_words", F.size("words").cast("long"))
           .withColumn("word_chars", (F.length(text) - F.size("parts") + 1).cast("long"))
           .withColumn("n_symbols", (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"))
           .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
           .drop("parts", "lines"))
    out = out.withColumn("pairs", _pairs(F.transform("words", lambda w: F.xxhash64(w))))
    out = out.withColumn("triples", F.slice(_pairs(F.col("pairs")), 1, F.greatest(F.size("pairs") - 2, F.lit(0))))
    # where windows repeat, sort them as (hash, position), so that equal ones are neighbours
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    windows = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("windows", F.when(repeats, windows))
    following = F.concat(F.slice("windows", 2, F.size("windows")), F.array(F.lit(None)))
    out = out.withColumn("same_as_next", F.zip_with("windows", following, lambda a, b: a["h"].eqNullSafe(b["h"])))
    before = F.concat(F.array(F.lit(False)), F.col("same_as_next"))
    marked = F.zip_with(
        F.zip_with("windows", "same_as_next", lambda a, b: F.struct(a["i"].alias("i"), b.alias("next"))),
        before, lambda a, b: F.when(a["next"] | b, a["i"]))
    covered = F.aggregate(
        F.array_sort(F.array_compact(marked)), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))
    return (out.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long"))
            .drop("pairs", "triples", "windows", "same_as_next"))


def _features(buckets: int) -> Column:
    """Hashed n-grams of the column ``words``: the endings of each word and the next, two characters each."""
    endings = F.transform("words", lambda w: F.xxhash64(F.substring(w, -2, 2)))
    return F.transform(_pairs(endings), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int, max_trusted: int) -> list[float]:
    """By bucket, the log of a hashed n-gram's share in trusted text over its share in all text.

    The corpus counts cover every row of ``docs``.  The trusted side is the
    documents named in ``trusted`` (``doc_id``), at most ``max_trusted`` of
    them, taken in the order of a hash of their ids.
    """
    chosen = (trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1)))
    counts = (docs.select("doc_id", F.array_remove(_parts(F.col("text")), "").alias("words"))
              .join(F.broadcast(chosen), "doc_id", "left")
              .select(F.explode(_features(buckets)).alias("bucket"), F.coalesce("trusted", F.lit(0)).alias("trusted"))
              .groupBy("bucket").agg(F.sum("trusted").alias("target"), F.count("*").alias("corpus"))).collect()
    target, corpus = (sum(r[k] for r in counts) for k in ("target", "corpus"))
    weights = [0.0] * buckets
    for r in counts:
        # one pseudo-count in the trusted text and its equal in the larger corpus: rare n-grams weigh little
        weights[r["bucket"]] = math.log((r["target"] + 1) / (r["corpus"] * target / corpus + 1))
    return weights


def quality_verdicts(docs: DataFrame, trusted: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                     threshold: float = -0.5, buckets: int = 16384, max_trusted: int = 50_000) -> DataFrame:
    """Judge every row of ``docs``; returns ``doc_id``, the base counts, ``score``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or
    when more than ``max_repeat_percent`` percent of its words stand in
    three-word windows found more than once.  The others are kept when their
    mean log ratio per n-gram is at least ``threshold``.  Null and empty texts
    have no words and fail.  Without trusted documents every score is 0.
    Repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    return _judged(docs.select("doc_id", "text"), trusted, min_words, max_repeat_percent, threshold, buckets, max_trusted).drop("text")


def good_documents(docs: DataFrame, trusted: DataFrame, **rules: float) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, each judged by its own text; all columns stay."""
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    # the optimizer moves no condition below a row number; moved there, it would compute the counts again at every mention
    judged = _judged(whole, trusted, **rules).withColumn("number", F.monotonically_increasing_id())
    return judged.where("kept and number >= 0").select(*[c if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _judged(docs: DataFrame, trusted: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, threshold: float = -0.5,
            buckets: int = 16384, max_trusted: int = 50_000) -> DataFrame:
    """Add counts, score and verdict to each row."""
    weights = ngram_weights(docs, trusted, buckets, max_trusted)
    table = F.split(F.lit(",".join(f"{w:.3f}" for w in weights)), ",").cast("array<double>")  # one constant, folded once
    counted = base_counts(docs).withColumn("features", _features(buckets))
    total = F.aggregate("features", F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (counted.withColumn("score", total / F.greatest(F.col("n_words"), F.lit(1)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .drop("words", "features"))
