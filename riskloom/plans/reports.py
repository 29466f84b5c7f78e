"""Reports over scored payments: hourly rollup, heatmap, feed, lookups and case reviews.

Every report starts from scored ledger rows (one row per distinct payment
with its scores, see :func:`riskloom.plans.scoring.scored_features`).  The
rollup is a grouped aggregate (partial aggregation before the shuffle); the
heatmap and matrix read only the rollup, which has at most one row per
(category, country, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.functions import payload as J
from riskloom.functions import scoring as S
from riskloom.functions.ids import hex_key, well_formed_ref
from riskloom.operators.skew import salted_join
from riskloom.plans.scoring import SCORE_COLUMNS
from riskloom.schemas import MONEY_SUM, SCORE
from riskloom.sources.tables import ledger

ROLLUP_COLUMNS = ["merchant_category", "country", "transaction_hour", "transaction_count", "flagged_count",
                  "total_volume", "avg_risk_score"]

def half_up_mean_cents(sum_cents, n):
    """Mean of non-negative cent values rounded half up, in integer arithmetic, as decimal(5,2)."""
    cents = F.floor((F.lit(2) * sum_cents + n) / (F.lit(2) * n))
    return F.when(n > 0, (cents / F.lit(100)).cast(SCORE)).otherwise(F.lit(0).cast(SCORE))


#: The hourly rollup as sums, which add up over any split of the payments.
ROLLUP_SUMS = ("merchant_category string, country string, transaction_hour timestamp, transaction_count long, "
               "flagged_count long, total_volume decimal(22,2), scored_cents long, scored_count long")
ROLLUP_KEY = ["merchant_category", "country", "transaction_hour"]


def rollup_sums(scored: DataFrame) -> DataFrame:
    """Count, flagged payments, volume and score sums per category, country and hour."""
    cents = F.when(F.col("composite_score").isNotNull(), (F.col("composite_score") * 100).cast("long"))
    return scored.groupBy("merchant_category", "country", F.date_trunc("hour", F.col("created_at")).alias("transaction_hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged_count"),
        F.sum("amount").cast(MONEY_SUM).alias("total_volume"),
        F.sum(cents).alias("scored_cents"), F.count(cents).alias("scored_count"))


def add_rollup_sums(sums: DataFrame) -> DataFrame:
    """Add up the sums of several parts of the ledger."""
    names = [part.split()[0] for part in ROLLUP_SUMS.split(", ")][3:]
    return sums.groupBy(*ROLLUP_KEY).agg(*[F.sum(c).cast(dict(sums.dtypes)[c]).alias(c) for c in names])


def finish_rollup(sums: DataFrame) -> DataFrame:
    """The rollup as it is read, with mean scores in place of their sums."""
    return sums.select(*ROLLUP_KEY, "transaction_count", "flagged_count", "total_volume",
                       half_up_mean_cents(F.col("scored_cents"), F.col("scored_count")).alias("avg_risk_score"))


def risk_dashboard(scored: DataFrame) -> DataFrame:
    """Hourly rollup per category and country: payments, flagged payments, volume, mean composite.

    Rows without a composite score add to the count and volume only; a group
    with no scored row has mean 0.00.
    """
    return finish_rollup(rollup_sums(scored))


def store_rollup(rollup: DataFrame, location: str) -> None:
    """Store the rollup as a table at ``location``, replacing the previous refresh."""
    rollup.write.mode("overwrite").parquet(location)


def dashboard_metrics(rollup: DataFrame) -> DataFrame:
    """The rollup, newest hour first, then category and country in text order."""
    return rollup.orderBy(F.col("transaction_hour").desc(), "merchant_category", "country")


def axis_codes(risk_axes: DataFrame) -> tuple[list[str], list[str]]:
    """Country and category codes of the heatmap axes, in display order.

    The axes are a small configuration table; they are read on the driver
    because they name the grid's rows and the matrix's columns.
    """
    rows = (risk_axes.dropDuplicates(["axis", "code"]).orderBy("axis", "position", "code").collect())
    countries = [r["code"] for r in rows if r["axis"] == "country"]
    categories = [r["code"] for r in rows if r["axis"] == "category"]
    return countries, categories


def risk_heatmap(rollup: DataFrame, countries: list[str], categories: list[str]) -> DataFrame:
    """Country by category grid over the whole rollup, including cells with no activity."""
    spark = rollup.sparkSession
    in_axes = rollup.where(F.col("country").isin(countries) & F.col("merchant_category").isin(categories))
    cells = in_axes.groupBy("country", "merchant_category").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("flagged_count").alias("flagged_count"),
        F.sum("total_volume").cast(MONEY_SUM).alias("total_volume"),
        F.max("avg_risk_score").alias("peak_risk_score"),
    )
    grid = spark.createDataFrame([(c, k) for c in countries for k in categories],
                                 "country string, merchant_category string")
    joined = grid.join(F.broadcast(cells), ["country", "merchant_category"], "left")
    count = F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long")
    flagged = F.coalesce(F.col("flagged_count"), F.lit(0)).cast("long")
    return joined.select(
        "country", "merchant_category",
        count.alias("transaction_count"),
        flagged.alias("flagged_count"),
        F.coalesce(F.col("total_volume"), F.lit(0)).cast(MONEY_SUM).alias("total_volume"),
        F.coalesce(F.col("peak_risk_score"), F.lit(0)).cast(SCORE).alias("peak_risk_score"),
        F.when(count > 0, flagged.cast("double") / count).otherwise(F.lit(0.0)).alias("flagged_ratio"),
        F.when(count == 0, F.lit("no_activity")).when(flagged == 0, F.lit("safe"))
        .otherwise(F.lit("flagged")).alias("cell_state"),
    )


def heatmap_matrix(heatmap: DataFrame, categories: list[str], measure: str = "transaction_count") -> DataFrame:
    """One row per country, one column per category holding ``measure``."""
    wide = heatmap.groupBy("country").pivot("merchant_category", categories).agg(F.first(measure))
    dtype = dict(heatmap.dtypes)[measure]
    return wide.select("country", *[F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c) for c in categories])


def feed_payload(scored: DataFrame, users: DataFrame) -> DataFrame:
    """The JSON event of every scored payment; ``scored`` must carry merchant, device and address."""
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    rows = salted_join(scored, names, ["user_id"], "left", salt_cols=["id"])
    cols = {name: F.col(name) for name in J.FEED_FIELDS if name not in ("transaction_id",)}
    cols["transaction_id"] = F.col("id")
    return rows.select(F.col("id").alias("transaction_id"), "created_at", "seq",
                       J.feed_event(cols).alias("payload"))


def score_breakdown(payloads: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed events read back into typed rows with a display name and a risk band."""
    e = payloads.select(J.read_event(F.col("payload")).alias("e")).select("e.*")
    zero = F.lit(0).cast(SCORE)
    scores = {c: F.coalesce(F.col(c), zero) for c in ("velocity_score", "deviation_score", "ring_score",
                                                        "composite_score")}
    return e.select(
        "transaction_id", "user_id",
        F.coalesce(F.col("user_name"), F.concat(F.lit("User #"), F.col("user_id").cast("string")))
        .alias("display_name"),
        "amount", "created_at",
        *[v.alias(k) for k, v in scores.items()],
        F.coalesce(F.col("flagged"), F.lit(False)).alias("flagged"),
        S.risk_band(scores["composite_score"], cfg).alias("band"),
    )


def latest(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest rows in arrival order, newest first (a top-k, not a full sort)."""
    return rows.orderBy(F.col("created_at").desc(), F.col("seq").desc()).limit(n)


def latest_feed(feed: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent events in arrival order, newest first."""
    return latest(feed, n).select("transaction_id", "created_at", "seq", "payload")


def stored_scores(scored: DataFrame, computed_at=None) -> DataFrame:
    """Score rows as stored: one per payment with a composite score, stamped ``computed_at``."""
    stamp = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    return scored.where(F.col("composite_score").isNotNull()).select(
        F.col("id").alias("transaction_id"), *SCORE_COLUMNS, stamp.alias("computed_at"))


def transactions_with_scores(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Every distinct payment with its stored score row; unscored payments keep null scores."""
    rows = ledger(transactions).select(F.col("id").alias("transaction_id"), "created_at", "user_id", "amount",
                                       "merchant_category", "country")
    return rows.join(scores.select("transaction_id", *SCORE_COLUMNS), "transaction_id", "left")


def lookup_score(lookups: DataFrame, scores: DataFrame) -> DataFrame:
    """Answer score lookups: 400 for a malformed id, 404 when no score is stored, else 200 and the scores."""
    refs = lookups.select("lookup_id", "transaction_ref").withColumns({
        "ok": well_formed_ref(F.col("transaction_ref")),
        "key": hex_key(F.col("transaction_ref")),
    })
    store = scores.select(hex_key(F.col("transaction_id")).alias("key"), "transaction_id", *SCORE_COLUMNS)
    joined = refs.join(store, "key", "left")
    code = (F.when(~F.col("ok"), F.lit(400))
            .when(F.col("transaction_id").isNull(), F.lit(404))
            .otherwise(F.lit(200)))
    found = code == 200
    return joined.select(
        "lookup_id", code.alias("result_code"),
        F.when(found, F.col("transaction_id")).alias("transaction_id"),
        *[F.when(found, F.col(c)).alias(c) for c in SCORE_COLUMNS])


def user_risk_profile(scored: DataFrame, users: DataFrame, rings: DataFrame) -> DataFrame:
    """Per paying user: activity, flagged payments, peak score, first and last time, ring and home."""
    per_user = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.count(F.when(F.col("flagged"), F.lit(1))).alias("flagged_count"),
        F.max("composite_score").alias("max_composite"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    homes = users.select(F.col("id").alias("user_id"), "home_country")
    return (per_user.join(homes, "user_id", "left")
            .join(rings.select("user_id", "ring_id"), "user_id", "left")
            .select("user_id", "home_country", "payments", "total_amount", "flagged_count", "max_composite",
                    "first_at", "last_at", "ring_id"))


def flagged_ring_alerts(scored: DataFrame, rings: DataFrame) -> DataFrame:
    """Rings with at least one payment flagged on arrival, with counts and amounts of those payments."""
    flagged = scored.where(F.col("flagged")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"),
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    tagged = flagged.join(rings.select("user_id", "ring_id", "ring_size"), "user_id")
    return tagged.groupBy("ring_id", "ring_size").agg(
        F.sum("n").alias("flagged_count"),
        F.sum("v").cast(MONEY_SUM).alias("flagged_volume"),
        F.min("lo").alias("first_flagged_at"),
        F.max("hi").alias("last_flagged_at"),
    )
