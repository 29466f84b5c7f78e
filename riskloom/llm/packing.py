"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full pieces and a rest.  How the
rests share sequences is a cutting-stock problem on their length histogram,
solved by column generation: a linear program weighs filling patterns, and a
knapsack over its prices proposes the next pattern until none helps.  The
histogram has a bounded number of classes, so this step is small for any
corpus.  Patterns are then rounded to whole numbers of sequences, and each
piece finds its place by its rank within its length class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.chunk_cache import library_cache
from riskloom.llm.common import TaskFile, slices, stored


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, sequence: int) -> DataFrame:
    """Tokenise every text and cut it: ``doc_id, start, length, doc_tokens, ids, ids_crc32``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``end_id`` closes each document.
    """
    vocabulary = TaskFile(docs.sparkSession, tokenizer_file, library_cache)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.get()
        for names, texts in (b.columns for b in slices(batches, 1000)):
            out: dict[str, list] = {"doc_id": [], "start": [], "length": [], "doc_tokens": [], "ids": []}
            for name, ids in zip(names.to_pylist(), tokens.encode(texts.to_pylist())):
                ids += end
                for lo in range(0, len(ids), 4 * sequence):
                    part = ids[lo:lo + 4 * sequence]
                    for column, value in zip(out.values(), (name, lo // 4, len(part) // 4, len(ids) // 4, part)):
                        column.append(value)
            yield pa.record_batch({k: pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()})

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("ids_crc32", F.crc32("ids"))


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The filling of ``room`` with the highest total price (unbounded knapsack)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        best[w] = best[w - 1]
        usable = sizes <= w
        if usable.any():
            values = np.where(usable, best[w - sizes] + prices, -1.0)
            k = int(values.argmax())
            if values[k] > best[w] + 1e-12:
                best[w], last[w] = values[k], k
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if last[w] < 0:
            w -= 1
        else:
            pattern[last[w]] += 1
            w -= sizes[last[w]]
    return pattern


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (how many pieces of each size) and how many sequences follow each.

    Every piece of ``demand`` gets a place.  The linear program stops when its
    bound proves it within 0.1 % of the fewest sequences possible.
    """
    if not len(sizes):
        return []
    columns = np.diag(room // sizes).astype(float)
    inverse, amount = np.diag(1 / np.diag(columns)), demand / np.diag(columns)
    while True:
        prices = inverse.sum(axis=0)
        entering = _best_pattern(prices, sizes, room)
        if prices @ entering < 1.001:
            break
        direction = inverse @ entering
        ratios = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amount = np.maximum(amount - step * direction, 0)
        amount[out] = step
        columns[:, out] = entering
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
    left = demand.astype(np.int64).copy()
    chosen: list[tuple[np.ndarray, int]] = []

    def use(pattern: np.ndarray, times: int) -> None:
        if times:
            chosen.append((pattern, times))
            left[:] -= pattern * times

    for pattern, times in zip(columns.T.astype(np.int64), np.floor(amount + 1e-9).astype(np.int64)):
        wanted = pattern > 0
        use(pattern, int(min(times, (left[wanted] // pattern[wanted]).min())))
    while left.any():  # what rounding left over: largest first
        pattern, free = np.zeros_like(left), room
        for k in np.argsort(-sizes):
            pattern[k] = min(left[k], free // sizes[k])
            free -= pattern[k] * sizes[k]
        used = pattern > 0
        use(pattern, int((left[used] // pattern[used]).min()))
    return chosen


def _places(parts: DataFrame, sequence: int, grain: int) -> DataFrame:
    """Where each rank of a length class goes: ``size, first_rank, ranks, each, first_sequence``."""
    found = sorted(parts.groupBy("size").count().collect())  # at most sequence / grain classes
    sizes, demand = (np.array([r[k] for r in found], np.int64) for k in (0, 1))
    rank, sequences, rows = np.zeros(len(sizes), np.int64), 0, []
    for pattern, times in fill_patterns(sizes, demand, sequence // grain):
        for k in np.flatnonzero(pattern):
            rows.append((int(sizes[k]), int(rank[k]), int(pattern[k]) * times, int(pattern[k]), sequences))
            rank[k] += pattern[k] * times
        sequences += times
    return parts.sparkSession.createDataFrame(
        rows, "size long, first_rank long, ranks long, each long, first_sequence long")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, sequence: int = 4096, grain: int = 16) -> DataFrame:
    """Pack all documents: ``doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id, offset``.

    One row per piece.  ``start`` is the piece's place in its document and
    ``offset`` its place in the sequence, without gaps.  ``grain`` is the width
    of a length class in tokens, the most that a piece can leave unused.  A null
    or empty text is a document of the end token alone.  Repeated rows are
    packed as often as they occur; a null doc_id stays null.
    """
    numbered = pieces(docs, tokenizer_file, end_id, sequence).withColumn("piece", F.monotonically_increasing_id())
    whole = stored(numbered, "pieces")
    parts = whole.select("piece", "length", F.ceil(F.col("length") / grain).alias("size"))  # without the ids, which take the most room
    places = _places(parts, sequence, grain)
    # rank within a class: count in shards, then add the shards before; no class meets in one task
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards)))
    before = (parts.groupBy("size", "shard").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("size").orderBy("shard")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("size", "shard").orderBy("piece")) - 1
    ranked = (parts.withColumn("within", within).join(before, ["size", "shard"])
              .withColumn("rank", F.col("before") + F.col("within")))
    from_first = F.col("rank") - F.col("first_rank")
    placed = (ranked.join(F.broadcast(places), "size")
              .where((from_first >= 0) & (from_first < F.col("ranks")))
              .withColumn("sequence_id", F.col("first_sequence") + F.floor(from_first / F.col("each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    placed = placed.select("piece", "sequence_id", (F.sum("length").over(earlier) - F.col("length")).alias("offset"))
    return whole.join(placed, "piece").select(
        "doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "sequence_id", "offset")
