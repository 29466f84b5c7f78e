"""Continuously parse, validate and append payment requests arriving on a stream.

Each micro-batch drops requests already processed in earlier batches, which it
looks up in the hashed buckets of its own requests only.  It validates the rest
as :mod:`riskloom.sources.ingest` does and appends accepted payments to the
monthly ledger.  Ids and arrival numbers derive from the request and the batch,
so a repeated batch finds its rows already stored.  The outcome of each request
goes to ``results/batch_id=N``, the rejects to ``rejected/batch_id=N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import ingest as I
from riskloom.sources import sinks
from riskloom.streaming.state import BatchTable


class RequestIngestor:
    """``foreachBatch`` handler for the request stream."""

    def __init__(self, users: DataFrame, cards: DataFrame, devices: DataFrame, state_dir: str):
        self.users, self.cards, self.devices = users, cards, devices
        self.state_dir = state_dir.rstrip("/")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen = BatchTable(spark, f"{self.state_dir}/requests", "request_id long", ["request_id"], merge=DataFrame.distinct)
        batch = batch_df.dropDuplicates(["request_id"])
        batch = batch.join(seen.before(batch_id, batch), "request_id", "left_anti")
        checked = I.resolve_references(I.parse_requests(batch), self.users, self.cards, self.devices)
        checked.write.mode("overwrite").parquet(f"{self.state_dir}/checked/batch_id={batch_id}")
        checked = spark.read.parquet(f"{self.state_dir}/checked/batch_id={batch_id}")
        seen.add(checked, batch_id)
        sinks.write_monthly(I.accepted_payments(checked, self.last_number(checked, batch_id)), f"{self.state_dir}/transactions")
        I.rejected_requests(checked).write.mode("overwrite").parquet(
            f"{self.state_dir}/rejected/batch_id={batch_id}")
        I.request_results(checked).write.mode("overwrite").parquet(f"{self.state_dir}/results/batch_id={batch_id}")

    def last_number(self, checked: DataFrame, batch_id: int) -> int:
        """The last arrival number of the batches before; stores that of this batch, so a repeat numbers alike."""
        spark, path = checked.sparkSession, f"{self.state_dir}/numbers"
        before = spark.read.parquet(f"{path}/batch_id={batch_id - 1}").first()["last"] if batch_id else 0
        last = before + checked.where("accepted").count()
        spark.createDataFrame([(last,)], "last long").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return before


def start(source: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame, state_dir: str,
          checkpoint_location: str, trigger: dict | None = None):
    """Start ingesting the streaming ``payment_requests`` source; returns the ``StreamingQuery``."""
    writer = source.writeStream.foreachBatch(RequestIngestor(users, cards, devices, state_dir)).option(
        "checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def results(spark: SparkSession, state_dir: str) -> DataFrame:
    """Outcome of every request processed so far."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/results").drop("batch_id")
