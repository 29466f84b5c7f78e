"""Binary files of token ids in document order, and their reader.

A dataset is a folder of Parquet files whose rows are blocks of about
``BLOCK_IDS`` ids.  A block holds whole documents: their ids in Simple-8b
words, the number of ids of each document, and the block's place in its shard.
Shards are ranges of doc_id in ascending order, one per writing task, so the
place of any document follows from the ids per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import simple8b
from riskloom.llm.chunk_cache import library_cache
from riskloom.llm.common import TaskFile, slices

BLOCK_IDS = 65536
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("escape", pa.int32()), ("words", pa.binary()), ("escaped", pa.binary())])
BLOCKS_DDL = ("shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
              "escape int, words binary, escaped binary")


def _block(shard: int, start: int, names: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    whole = np.frombuffer(b"".join(ids), "<u4")
    escape, words, escaped = simple8b.encode(whole)
    row = {"shard": shard, "start": start, "n_ids": len(whole), "doc_ids": names, "lengths": [len(x) // 4 for x in ids],
           "escape": escape, "words": words.astype("<u8").tobytes(), "escaped": escaped.astype("<u4").tobytes()}
    return pa.RecordBatch.from_pylist([row], BLOCKS)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Tokenise every text, close it with ``end_id`` and write all ids in ascending doc_id order.

    A null or empty text is the end token alone.  Rows without doc_id come
    first; repeated doc_ids follow each other.  Other columns are ignored.
    """
    vocabulary = TaskFile(docs.sparkSession, tokenizer_file, library_cache)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, start = vocabulary.get(), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[bytes] = []
        size = 0
        for own, texts in (b.columns for b in slices(batches, 1000)):
            for name, found in zip(own.to_pylist(), tokens.encode(texts.to_pylist())):
                names.append(name)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= BLOCK_IDS:
                    yield _block(shard, start, names, ids)
                    names, ids, start, size = [], [], start + size, 0
        if names:
            yield _block(shard, start, names, ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard, not per block
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = batch.slice(row, 1).to_pylist()[0]
                ids = simple8b.decode(b["escape"], np.frombuffer(b["words"], "<u8"),
                                      np.frombuffer(b["escaped"], "<u4"), b["n_ids"]).astype("<u4").tobytes()
                stops = np.cumsum(b["lengths"])
                starts = stops - b["lengths"]
                yield pa.record_batch({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()), "start": b["shard_start"] + b["start"] + starts,
                    "n_tokens": pa.array(b["lengths"], pa.int64()),
                    "ids": pa.array([ids[4 * i:4 * j] for i, j in zip(starts, stops)], pa.binary())})

    return (blocks.join(F.broadcast(shards), "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
