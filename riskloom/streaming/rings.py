"""Keep ring membership and ring volume current as payments stream in.

A user gets a component label with the first link, and the label stays with
them.  When rings merge, the larger labels are forwarded to the smallest, which
is the smallest member id.  So a batch writes labels of new members and forwards
of merged rings, however large these are, and looks up only what its own users,
devices and addresses lead to.  Forwards are shortened whenever the batches
that wrote them are merged, so few steps lead from any label to the current one.

State under ``state_dir`` (see :mod:`riskloom.streaming.state`): ``rows`` (payments
seen), ``spend`` per user, ``hubs`` (first users of each value), ``labels`` and
``forwards``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators.components import connected_components
from riskloom.operators.features import position
from riskloom.operators.history import first_users
from riskloom.operators.links import attribute_uses, star_edges
from riskloom.operators.skew import salted_join
from riskloom.schemas import MONEY_SUM
from riskloom.session import checkpoint_dir
from riskloom.streaming.state import BatchTable

LEDGER_COLS = [f.name for f in schemas.TRANSACTIONS.fields]


def _add_spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.sum("spend").cast("decimal(38,2)").alias("spend"))


def _shortened(forwards: DataFrame) -> DataFrame:
    """Forwards that skip one step where their target was forwarded too."""
    onward = forwards.select(F.col("label").alias("target"), F.col("target").alias("further"))
    return forwards.join(onward, "target", "left").select("label", F.coalesce("further", "target").alias("target"))


class RingTracker:
    """``foreachBatch`` handler maintaining ring labels and spend."""

    def __init__(self, state_dir: str, salts: int = 16):
        spark, root, self.salts = SparkSession.active(), state_dir.rstrip("/"), salts
        self.rows = BatchTable(spark, f"{root}/rows", "user_id long, us long, id string", ["user_id"])
        self.spend = BatchTable(spark, f"{root}/spend", "user_id long, spend decimal(38,2)", ["user_id"], merge=_add_spend)
        self.hubs = BatchTable(spark, f"{root}/hubs", "kind string, value string, user_id long, first_pos struct<seq:long>",
                               ["kind", "value"], merge=first_users)
        self.labels = BatchTable(spark, f"{root}/labels", "user_id long, label long", ["user_id"])
        self.forwards = BatchTable(spark, f"{root}/forwards", "label long, target long", ["label"], merge=_shortened)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.select(*LEDGER_COLS).withColumn("us", F.unix_micros("created_at")).dropDuplicates(["id", "us"])
        batch = batch.join(self.rows.before(batch_id, batch), ["user_id", "us", "id"], "left_anti").checkpoint()
        self.rows.add(batch, batch_id)
        self.spend.add(batch.select("user_id", F.col("amount").alias("spend")), batch_id)

        uses = attribute_uses(batch, pos=position("seq"))
        values = uses.select("kind", "value").distinct()
        hubs = self.hubs.before(batch_id, values).join(values, ["kind", "value"], "left_semi")
        self.hubs.add(first_users(uses.join(hubs, ["kind", "value"], "left_anti")), batch_id)
        edges = star_edges(uses.unionByName(hubs), self.salts).where("src < dst").select("src", "dst").checkpoint()

        users = edges.select(F.col("src").alias("user_id")).union(edges.select("dst")).distinct()
        known = self.current_labels(users, batch_id).checkpoint()
        for end in ("src", "dst"):
            own = known.select(F.col("user_id").alias(end), "label")
            edges = edges.join(own, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
        merged = connected_components(edges, self.salts).select(F.col("user_id").alias("node"), F.col("component").alias("target"))
        new = users.join(known, "user_id", "left_anti")
        self.labels.add(new.join(merged, F.col("user_id") == F.col("node")).select("user_id", F.col("target").alias("label")), batch_id)
        moved = known.select("label").distinct().join(merged, F.col("label") == F.col("node")).where("label != target")
        self.forwards.add(moved, batch_id)

    def current_labels(self, users: DataFrame, batch_id: int) -> DataFrame:
        """``user_id, label``: the rings of those of ``users`` who had links before the batch."""
        found = self.labels.before(batch_id, users).join(users, "user_id", "left_semi")
        while True:
            asked = found.select("label").distinct()
            steps = self.forwards.before(batch_id, asked).join(asked, "label", "left_semi").checkpoint()
            if steps.isEmpty():
                return found
            found = salted_join(found, steps, ["label"], "left", self.salts, ["user_id"]).select(
                "user_id", F.coalesce("target", "label").alias("label"))


def start(source: DataFrame, state_dir: str, checkpoint_location: str, trigger: dict | None = None,
          salts: int = 16):
    """Start tracking rings on the streaming ledger ``source``; returns the ``StreamingQuery``."""
    checkpoint_dir(source.sparkSession)
    writer = source.writeStream.foreachBatch(RingTracker(state_dir, salts)).option(
        "checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def current_rings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Ring membership after the last processed batch: ``ring_id, user_id, ring_size, ring_volume``."""
    tracker = RingTracker(state_dir)
    ends = connected_components(tracker.forwards.all().select(F.col("label").alias("src"), F.col("target").alias("dst"))).select(
        F.col("user_id").alias("label"), "component")
    members = salted_join(tracker.labels.all(), ends, ["label"], "left", salt_cols=["user_id"]).select(
        "user_id", F.coalesce("component", "label").alias("component"))
    members = members.join(tracker.spend.all(), "user_id", "left").withColumn("spend", F.coalesce("spend", F.lit(0)))
    rings = members.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("ring_size"),
                                             F.sum("spend").cast(MONEY_SUM).alias("ring_volume"))
    return salted_join(members, rings, ["component"], salt_cols=["user_id"]).select(
        F.concat(F.lit("ring_"), F.col("component").cast("string")).alias("ring_id"), "user_id", "ring_size",
        "ring_volume").orderBy("ring_id", "user_id")
