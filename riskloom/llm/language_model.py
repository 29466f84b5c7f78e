"""Scores from a hierarchical Pitman-Yor language model of the corpus itself.

A restaurant per context serves words.  The context of a word is the ending of
the word before it (three bytes, hashed to 255 classes; short words are their
own endings), and all contexts share one parent restaurant of single words
above a uniform base.  Seats are drawn by Gibbs sweeps, and probabilities are
averaged over the sweeps after burn-in.

The corpus is dealt by word: everything about a word (its counts by context and
the documents that hold it) meets in one bucket, whose size is bounded.  Words
so frequent that they would fill a bucket are at most 2,000; only their counts
by context are gathered, and their probabilities go to every task.  Buckets
share nothing but a few totals per context, which one round passes to the next.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import slices, stored

CONTEXTS = 256  # class 0 is the start of a text
FREQUENT_SHARE = 1 / 2000
BATCH_TEXTS = 1500


@dataclass
class Tokens:
    """The tokens of a batch of texts: each text's words, then one end."""

    hashes: np.ndarray  # of the distinct tokens
    token: np.ndarray  # index into ``hashes``
    context: np.ndarray
    text: np.ndarray  # index of the text that holds each token
    lengths: np.ndarray


def read_tokens(texts: list[str | None]) -> Tokens:
    """Tokenise texts; A-Z count as lower case."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    end = index[b""]
    flat, lengths = array("i"), []
    for text in texts:
        before = len(flat)
        flat.extend(map(index.__getitem__, (text or "").encode().lower().split()))
        flat.append(end)
        lengths.append(len(flat) - before)
    token, lengths = np.frombuffer(flat, np.int32), np.array(lengths, np.int64)
    endings = np.fromiter((xxhash.xxh32_intdigest(w[-3:]) % (CONTEXTS - 1) + 1 for w in index), np.uint8, len(index))
    context = np.zeros(len(token), np.uint8)
    context[1:] = endings[token[:-1]]
    context[np.cumsum(lengths) - lengths] = 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index))
    return Tokens(hashes, token, context, np.repeat(np.arange(len(lengths)), lengths), lengths)


@dataclass
class Totals:
    """What the restaurants of all words have in common."""

    customers: np.ndarray  # per context
    tables: np.ndarray  # per context
    words: int  # distinct words in the training texts
    parent_tables: float
    strength: float = 1.0
    discount: float = 0.75

    @property
    def parent_customers(self) -> float:
        return float(self.tables.sum())

    def new_table(self) -> np.ndarray:
        """Per context, the weight of the parent's opinion."""
        return self.strength + self.discount * self.tables

    def single(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many customers and tables."""
        unseen = (self.strength + self.discount * self.parent_tables) / (self.words + 1)
        return (customers - self.discount * tables + unseen) / (self.strength + self.parent_customers)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator,
         last: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of each word anew: ``(tables, log weight)``.

    ``opening`` is the weight of a new table.  Customers sit down one after
    another; from the 33rd on in growing groups, whose chance of a new table is
    that of the group's middle.  A draw replaces the last one with the
    Metropolis ratio that makes up for the order.
    """
    order = np.argsort(-customers, kind="stable")
    n, a = customers[order], opening[order]
    tables, weight, i = (n > 0).astype(np.float64), np.zeros(len(n)), 1
    while (busy := int(np.searchsorted(-n, -i))) > 0:  # the first ``busy`` words have more than i customers
        group = np.minimum(max(1, i // 8) if i >= 32 else 1, n[:busy] - i)
        total = a[:busy] + i + (group - 1) / 2 - discount * tables[:busy]
        weight[:busy] += group * np.log(total)
        tables[:busy] += rng.binomial(group, np.minimum(1, a[:busy] / total))
        i += max(1, i // 8) if i >= 32 else 1
    drawn = np.empty_like(tables), np.empty_like(weight)
    drawn[0][order], drawn[1][order] = tables, weight
    if last is not None:
        stay = np.log(rng.random(len(n))) > drawn[1] - last[1]
        for new, old in zip(drawn, last):
            new[stay] = old[stay]
    return drawn


def sweeps(word: np.ndarray, context: np.ndarray, customers: np.ndarray, totals: Totals, seed: int, n: int = 6,
           burn_in: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Gibbs sweeps over the restaurants of some words, given the totals of all.

    The three arrays describe groups of equal word and context.  Returns each
    group's probability, averaged over the sweeps after burn-in, and the last
    numbers of tables per context and in the parent.
    """
    rng, words = np.random.default_rng(seed + 1), int(word.max(initial=-1)) + 1
    below, above, mean = None, None, np.zeros(len(word))
    parent = totals.single(np.bincount(word, customers > 0, words), np.ones(words))
    for k in range(n):
        below = seat(customers, totals.new_table()[context] * parent[word], totals.discount, rng, below)
        guests = np.bincount(word, below[0], words)
        base = (totals.strength + totals.discount * totals.parent_tables) / (totals.words + 1)
        above = seat(guests.astype(np.int64), np.full(words, base), totals.discount, rng, None)
        parent = totals.single(guests, above[0])
        if k >= burn_in:
            own = customers - totals.discount * below[0] + totals.new_table()[context] * parent[word]
            mean += own / (totals.strength + totals.customers[context]) / (n - burn_in)
    return mean, np.bincount(context, below[0], CONTEXTS), float(above[0].sum())


BUCKET = "bucket long, words binary, sizes binary, contexts binary, texts binary, keys binary"


def _deal(frequent: np.ndarray, buckets: int):
    """Send the tokens of each batch to the buckets of their words, and sum up those of frequent words."""

    def row(bucket, words=(), sizes=(), contexts=(), texts=(), keys=()) -> dict:
        made = ((words, "<u8"), (sizes, "<u4"), (contexts, "u1"), (texts, "<u4"), (keys, "<i8"))
        return {"bucket": bucket} | {k: np.asarray(v).astype(t).tobytes()
                                     for k, (v, t) in zip(("words", "sizes", "contexts", "texts", "keys"), made)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, held, texts in (b.columns for b in slices(batches, BATCH_TEXTS)):
            t = read_tokens(texts.to_pylist())
            keys, held = keys.to_numpy(), held.to_numpy(zero_copy_only=False)
            place = np.searchsorted(frequent, t.hashes)
            known = np.append(frequent, 0)[place] == t.hashes if len(frequent) else np.zeros(len(place), bool)
            often = known[t.token]
            rows = []
            counted = often & ~held[t.text]
            sums = np.bincount(t.context[counted] * np.int64(len(frequent)) + place[t.token[counted]],
                               minlength=CONTEXTS * len(frequent)).reshape(CONTEXTS, -1)
            rows += [row(-1 - c, sizes=sums[c]) for c in np.flatnonzero(sums.any(1)).tolist()]
            target = (t.hashes % np.uint64(buckets)).astype(np.int64)
            rest = np.flatnonzero(~often)
            rest = rest[np.argsort(target[t.token[rest]] * len(t.hashes) + t.token[rest], kind="stable")]
            token = t.token[rest]
            cuts = np.searchsorted(target[token], np.arange(buckets + 1))
            for b, (lo, hi) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
                if lo < hi:
                    starts = np.flatnonzero(np.diff(token[lo:hi], prepend=-1))
                    docs, at = np.unique(t.text[rest[lo:hi]], return_inverse=True)
                    # the lowest bit of a text's number says whether it is held out
                    rows.append(row(b, t.hashes[token[lo:hi][starts]], np.diff(starts, append=hi - lo),
                                    t.context[rest[lo:hi]], at * 2 + held[docs][at], keys[docs]))
            for x in rows:
                yield pa.RecordBatch.from_pylist([x], pa.schema(
                    [("bucket", pa.int64()), *((k, pa.binary()) for k in ("words", "sizes", "contexts", "texts", "keys"))]))

    return run


#: a text's sums over the words of one bucket: key, known tokens, base and model score
PART_TYPES = ("<i8", "<u4", "<f8", "<f4")
GROUPS = ("bucket long, word binary, context binary, customers binary, tokens binary, texts binary, keys binary")


def _gather(group: pd.DataFrame) -> pd.DataFrame:
    """All that is dealt to one bucket as one row, sorted by word and context."""
    bucket = int(group["bucket"].iat[0])
    column = lambda name, kind: [np.frombuffer(x, kind) for x in group[name]]
    sizes = column("sizes", "<u4")
    if bucket < 0:
        made = (b"", b"", np.sum(sizes, axis=0, dtype=np.int64).tobytes(), b"", b"", b"")
    else:
        _, at = np.unique(np.concatenate(column("words", "<u8")), return_inverse=True)
        at = np.repeat(at.astype(np.uint32 if len(at) < 2**24 else np.int64), np.concatenate(sizes))
        owners = column("keys", "<i8")
        shift = np.cumsum([0, *map(len, owners[:-1])])
        texts = np.concatenate([x + np.uint32(2 * s) for x, s in zip(column("texts", "<u4"), shift)])
        both = at * CONTEXTS + np.concatenate(column("contexts", "u1"))
        order = np.argsort(both, kind="stable")
        both, texts = both[order], texts[order]
        starts = np.flatnonzero(np.diff(both, prepend=-1))
        tokens = np.diff(starts, append=len(both))
        customers = np.add.reduceat(1 - (texts & 1).astype(np.int64), starts)
        made = ((both[starts] // CONTEXTS).astype("<u4").tobytes(), (both[starts] % CONTEXTS).astype("u1").tobytes(),
                customers.tobytes(), tokens.astype("<u4").tobytes(), (texts >> 1).astype("<u4").tobytes(),
                np.concatenate(owners).tobytes())
    return pd.DataFrame([(bucket, *made)], columns=[x.split()[0] for x in GROUPS.split(", ")])


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, as each holds a whole bucket."""
    return (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows))


def _groups(bucket: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(bucket["word"], "<u4").astype(np.int64), np.frombuffer(bucket["context"], "u1"),
            np.frombuffer(bucket["customers"], np.int64))


def _sum_rounds(buckets: DataFrame, frequent: tuple, totals: Totals | None) -> Totals:
    """One round over all words: the totals that follow from ``totals``, or a first guess."""

    def parts(bucket: int, word: np.ndarray, context: np.ndarray, customers: np.ndarray) -> list[float]:
        words = len(np.unique(word[customers > 0]))
        if totals is None:
            tables, parent = np.bincount(context, customers**0.75, CONTEXTS), float(words)
        else:
            _, tables, parent = sweeps(word, context, customers, totals, bucket)
        return [words, parent, *np.bincount(context, customers, CONTEXTS), *tables]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _rows(batch):
                yield pa.record_batch({"k": np.arange(2 + 2 * CONTEXTS), "v": np.array(parts(x["bucket"], *_groups(x)), float)})

    found = buckets.select("bucket", "word", "context", "customers").mapInArrow(run, "k long, v double").groupBy("k").agg(F.sum("v"))
    sums = np.array(parts(-1, *frequent), float)
    for k, v in found.collect():  # a fixed number of totals
        sums[k] += v
    return Totals(sums[2:2 + CONTEXTS], sums[2 + CONTEXTS:], int(sums[0]), sums[1])


def score(docs: DataFrame, folds: int = 7, held_out: int = 2, bucket_tokens: int = 2_000_000) -> DataFrame:
    """Log10 probability of every text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the documents whose crc32 of the doc_id's digits,
    modulo ``folds``, is not ``held_out``.  ``n_known`` counts tokens seen
    there, ``train_tokens`` all tokens there.  ``base_score`` is the add-one
    probability of the single tokens.  A null or empty text is one end.  A row
    without doc_id is a training text; copies of a row get the same scores.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), (fold == held_out).alias("held_out"), "text", "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_TEXTS):
            t = read_tokens(batch.column(0).to_pylist())
            n = np.bincount(t.token, minlength=len(t.hashes))
            # a word that is frequent in the corpus is so in some batch, and those batches hold half of it at least
            often = np.flatnonzero(n >= len(t.token) * FREQUENT_SHARE)
            yield pa.record_batch({"word": pa.array([None, *t.hashes[often].view(np.int64).tolist()], pa.int64()),
                                   "n": np.append(len(t.token), n[often])})

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent_words")
    tokens = (counts.where("word is null").first() or {"n": 0})["n"]
    words = counts.where(F.col("word").isNotNull() & (F.col("n") >= tokens * FREQUENT_SHARE)).collect()  # 2,000 at most
    frequent = np.sort(np.array([r["word"] for r in words], np.int64).view(np.uint64))

    n_buckets = max(2 * spark.sparkContext.defaultParallelism, -(-tokens // bucket_tokens))
    dealt = docs.select("key", "held_out", "text").mapInArrow(_deal(frequent, n_buckets), BUCKET)
    gathered = stored(dealt.groupBy("bucket").applyInPandas(_gather, GROUPS), "word_buckets")
    buckets, width = gathered.where("bucket >= 0"), len(frequent)
    table = np.zeros((CONTEXTS, width), np.int64)
    for r in gathered.where("bucket < 0").select("bucket", "customers").collect():  # a row per context
        table[-1 - r["bucket"]] = np.frombuffer(r["customers"], np.int64)
    groups = np.tile(np.arange(width), CONTEXTS), np.repeat(np.arange(CONTEXTS), width), table.ravel()
    totals = _sum_rounds(buckets, groups, None)
    totals = _sum_rounds(buckets, groups, totals)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _rows(batch):
                word, context, customers = _groups(x)
                chance = np.log10(sweeps(word, context, customers, totals, x["bucket"])[0])
                times, text = np.frombuffer(x["tokens"], "<u4"), np.frombuffer(x["texts"], "<u4")
                seen = np.bincount(word, customers)[word]
                keys = np.frombuffer(x["keys"], "<i8")
                sums = [np.bincount(text, np.repeat(v, times), len(keys)) for v in (seen > 0, np.log10(seen + 1), chance)]
                order = np.argsort(keys % n_buckets, kind="stable")
                cuts = np.searchsorted(keys[order] % n_buckets, np.arange(n_buckets + 1))
                parts = [[v[order[lo:hi]].astype(kind).tobytes() for lo, hi in zip(cuts, cuts[1:])]
                         for v, kind in zip((keys, *sums), PART_TYPES)]
                yield pa.record_batch({"home": np.arange(n_buckets)} | {
                    name: pa.array(v, pa.binary()) for name, v in zip(("key", "known", "base", "score"), parts)})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        columns = [np.concatenate([np.frombuffer(x, kind) for x in group[name]])
                   for name, kind in zip(("key", "known", "base", "score"), PART_TYPES)]
        keys, at = np.unique(columns[0], return_inverse=True)
        return pd.DataFrame({"key": keys} | {name: np.bincount(at, v, len(keys))
                                             for name, v in zip(("known", "base", "score"), columns[1:])})

    chances = spark.sparkContext.broadcast(np.log10(sweeps(*groups, totals, -1)[0]))
    seen = table.sum(0)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_TEXTS):
            t = read_tokens(batch.column("text").to_pylist())
            place = np.searchsorted(frequent, t.hashes)
            often = (np.append(frequent, 0)[place] == t.hashes if width else np.zeros(len(place), bool))[t.token]
            word, text = place[t.token[often]], t.text[often]
            own = chances.value[t.context[often] * np.int64(width) + word]
            sums = [np.bincount(text, v, len(t.lengths)) for v in ((seen[word] > 0), np.log10(seen[word] + 1), own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *map(pa.array, sums), batch.column("doc_id"), batch.column("held_out"), pa.array(t.lengths)],
                ["key", "known", "base", "score", "doc_id", "held_out", "n_tokens"])

    sums = "key long, known double, base double, score double"
    rows = docs.mapInArrow(common, sums + ", doc_id long, held_out boolean, n_tokens long").unionByName(
        buckets.mapInArrow(rare, "home long, key binary, known binary, base binary, score binary")
        .groupBy("home").applyInPandas(add_up, sums), allowMissingColumns=True)
    copies = F.count("n_tokens")
    smallest = float(np.log10(totals.customers.sum() + totals.words + 1))
    return (rows.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.sum("known") / copies).cast("long").alias("n_known"), F.lit(int(totals.customers.sum())).cast("long").alias("train_tokens"),
        (F.sum("base") / copies - F.max("n_tokens") * smallest).alias("base_score"), (F.sum("score") / copies).alias("score"),
        copies.alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("key", "copies", "copy"))
