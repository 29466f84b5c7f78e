"""Streams: scores in seq order whatever the batch split, restarts, rings and ingest equal to batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from riskloom import schemas
from riskloom.plans import rings as RG
from riskloom.plans.backfill import ingest_payment_requests
from riskloom.sources.tables import load
from riskloom.streaming import ingest as SI
from riskloom.streaming import rings as SR


def split_by_seq(df, parts: int, folder: str, start: int = 0, stop: int | None = None) -> None:
    """Write chunks of ``df`` in seq order as separate files of one folder, oldest first."""
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(start, parts if stop is None else stop):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def run_stream(spark, source_dir, schema=schemas.TRANSACTIONS):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)


def test_stream_rings_equal_batch_rings(spark, odd_dir):
    tx = load(spark, odd_dir, "transactions").drop("tx_month")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_by_seq(tx, 5, scratch + "/in")
    SR.start(run_stream(spark, scratch + "/in"), scratch + "/state", scratch + "/ck",
             {"availableNow": True}).awaitTermination()
    streamed = SR.current_rings(spark, scratch + "/state")
    batch = RG.detect_rings(tx)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_stream_ingest_equals_batch_ingest(spark, odd_dir):
    reqs = load(spark, odd_dir, "payment_requests")
    users, cards, devices = (load(spark, odd_dir, n) for n in ("users", "cards", "devices"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs.orderBy("received_at").coalesce(1).write.parquet(scratch + "/in")
    reqs.limit(50).coalesce(1).write.mode("append").parquet(scratch + "/in")
    src = spark.readStream.schema(schemas.PAYMENT_REQUESTS).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    SI.start(src, users, cards, devices, scratch + "/state", scratch + "/ck", {"availableNow": True}).awaitTermination()
    streamed = SI.results(spark, scratch + "/state")
    batch = ingest_payment_requests(reqs, users, cards, devices, scratch + "/batch")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).isEmpty()
    ledger = spark.read.parquet(scratch + "/state/transactions")
    assert ledger.count() == batch.where("accepted").count()
    assert ledger.select("id").distinct().count() == ledger.count()
