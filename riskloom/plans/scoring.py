"""Scoring of the payment ledger as of arrival.

``score_transactions`` is the flagship job: for every stored payment it
computes the velocity, deviation and ring factors from the rows that had
arrived before it (arrival order is ``(created_at, seq)``), the weighted
composite and the flag.  Later rows never change an earlier score.

The per-user features are partitioned by user and time bucket (see
:mod:`riskloom.operators.features`); ring growth comes from grouped minimums and
a few rounds over star edges (see :mod:`riskloom.operators.growth`).  Per-user
results reach the payments through the small per-(user, bucket) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_CONFIG, ScoringConfig
from riskloom.functions import scoring as S
from riskloom.operators.features import (arrival_features, bucketed_rows, position, seen_values,
                                         snapshot_features, trailing_activity)
from riskloom.sources.tables import ledger
from riskloom.operators.growth import ring_size_at, ring_thresholds
from riskloom.operators.links import attribute_uses, star_edges, users_within_reach
from riskloom.operators.skew import salted_join


def arrival_events(transactions: DataFrame, tie: int | Column = 0, scored: bool | Column = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows in the shape the feature engine reads; ``carry`` names extra columns to keep."""
    t = tie if isinstance(tie, Column) else F.lit(tie)
    s = scored if isinstance(scored, Column) else F.lit(scored)
    return transactions.select(
        "id", "user_id", "created_at", F.unix_micros("created_at").alias("us"), "seq",
        t.cast("int").alias("tie"), "amount", "country", "merchant_category", s.alias("scored"), *carry)


def growth_thresholds(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG,
                      pos_cols: tuple[str, ...] = ("us", "seq")) -> DataFrame:
    """Per linked user, arrival positions at which the ring reached 2..cap members.

    A position is ``struct(*pos_cols)``; by default ``(us, seq)``, the
    arrival order of a batch ledger.
    """
    rows = transactions if "us" in transactions.columns else transactions.withColumn(
        "us", F.unix_micros("created_at"))
    uses = attribute_uses(rows, pos=position(*pos_cols))
    return ring_thresholds(star_edges(uses, cfg.salt_buckets), cfg.ring_size_cap, cfg.salt_buckets)


def homes(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), "home_country")


def scored_features(transactions: DataFrame, users: DataFrame | None,
                    cfg: ScoringConfig = DEFAULT_CONFIG, with_ring: bool = True,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """All per-row inputs of the scores, and the scores themselves, one row per distinct payment.

    ``carry`` names ledger columns (such as ``merchant``) to keep on each row.
    """
    user_level = homes(users) if users is not None else None
    if with_ring:
        thresholds = growth_thresholds(transactions, cfg)
        user_level = thresholds if user_level is None else user_level.join(thresholds, "user_id", "full")
    f = arrival_features(arrival_events(transactions, carry=carry), cfg, user_level)
    return add_scores(f, cfg, with_ring=with_ring, with_home=users is not None)


def add_scores(f: DataFrame, cfg: ScoringConfig, with_ring: bool = True, with_home: bool = True,
               pos_cols: tuple[str, ...] = ("us", "seq")) -> DataFrame:
    """Score columns from the feature columns of :func:`arrival_features`."""
    home = F.col("home_country") if with_home else F.lit(None).cast("string")
    cols = {
        "daily_rate": S.daily_rate(F.col("count_h"), F.col("us") - F.col("first_us")),
        "new_country": F.col("first_country") & (home.isNull() | (F.col("country") != home)),
        "new_category": F.col("first_category"),
        "amount_zscore": S.amount_zscore(F.col("amount"), F.col("prior_count"), F.col("prior_mean"),
                                         F.col("prior_stddev")),
    }
    if with_ring:
        cols["ring_size"] = ring_size_at(F.col("thresholds"), position(*pos_cols), cfg.ring_size_cap)
    f = f.withColumns(cols)
    cols = {
        "velocity_score": S.velocity_score(
            F.col("cnt_10m"), F.col("cnt_1h"), F.col("cnt_24h"), F.col("sum_1h"), F.col("daily_rate"),
            F.col("prior_count"), F.col("prior_sum"), F.col("prior_mean"), cfg),
        "deviation_score": S.deviation_score(F.col("amount_zscore"), F.col("new_country"),
                                             F.col("new_category"), cfg),
    }
    if with_ring:
        cols["ring_score"] = S.ring_score(F.col("ring_size"), cfg)
    f = f.withColumns(cols)
    if with_ring:
        f = f.withColumn("composite_score", S.composite_score(
            F.col("velocity_score"), F.col("deviation_score"), F.col("ring_score"), cfg))
        f = f.withColumn("flagged", S.flagged(F.col("composite_score"), cfg))
    return f


SCORE_COLUMNS = ["velocity_score", "deviation_score", "ring_score", "composite_score", "flagged"]


def score_transactions(transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Velocity, deviation, ring, composite and flag of every payment as of its arrival."""
    f = scored_features(transactions, users, cfg)
    return f.select(F.col("id").alias("transaction_id"), "created_at", "user_id", *SCORE_COLUMNS)


def rolling_activity(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payment: count and sum of the user's payments in the trailing 10 minutes, hour and day."""
    rows = bucketed_rows(arrival_events(transactions), cfg)
    act = trailing_activity(rows, cfg)
    out = [F.col("id").alias("transaction_id"), "created_at", "user_id"]
    for w in cfg.window_widths:
        out += [F.col(f"cnt_{w}"), F.col(f"sum_{w}")]
    return act.select(*out)


def _features(transactions: DataFrame, users: DataFrame | None, cfg: ScoringConfig, *parts: str) -> DataFrame:
    """Scores of single factors; ``parts`` names the features they need."""
    user_level = homes(users) if users is not None else None
    f = arrival_features(arrival_events(transactions), cfg, user_level, parts=set(parts))
    return add_scores(f, cfg, with_ring=False, with_home=users is not None)


def amount_baseline(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payment: count, sum, mean and sample standard deviation of the user's earlier amounts."""
    f = arrival_features(arrival_events(transactions), cfg, parts={"totals"})
    return f.select(F.col("id").alias("transaction_id"), "created_at",
                    F.col("prior_count"), F.col("prior_sum").cast("decimal(22,2)").alias("prior_sum"),
                    "prior_mean", "prior_stddev")


def daily_rate(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payment: the user's payments per day since their first, with a one-day floor."""
    f = _features(transactions, None, cfg, "totals")
    return f.select(F.col("id").alias("transaction_id"), "created_at",
                    F.timestamp_micros("first_us").alias("first_at"), "daily_rate")


def novel_country(transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    f = _features(transactions, users, cfg, "country")
    return f.select(F.col("id").alias("transaction_id"), "created_at", "new_country")


def novel_category(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    f = _features(transactions, None, cfg, "category")
    return f.select(F.col("id").alias("transaction_id"), "created_at", "new_category")


def amount_zscore(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    f = _features(transactions, None, cfg, "totals")
    return f.select(F.col("id").alias("transaction_id"), "created_at", "amount_zscore")


def velocity_score(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    f = _features(transactions, None, cfg, "windows", "totals")
    return f.select(F.col("id").alias("transaction_id"), "created_at", "velocity_score")


def deviation_score(transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    f = _features(transactions, users, cfg, "totals", "country", "category")
    return f.select(F.col("id").alias("transaction_id"), "created_at", "new_country", "new_category",
                    "deviation_score")


def scored_selection(transactions: DataFrame, users: DataFrame, chosen: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`scored_features` of the ``chosen`` payments (``id, created_at, user_id``) only.

    It reads the payments of their users and, for the ring score, of the users
    within reach of them; nobody else's history is scored or shuffled.
    """
    payers = chosen.select("user_id").distinct()
    near = transactions.join(users_within_reach(transactions, payers), "user_id", "left_semi")
    user_level = homes(users).join(payers, "user_id", "left_semi").join(growth_thresholds(near, cfg), "user_id", "full")
    own = transactions.join(payers, "user_id", "left_semi")
    scored = add_scores(arrival_features(arrival_events(own, carry=carry), cfg, user_level), cfg)
    return scored.join(chosen.select("id", "created_at").distinct(), ["id", "created_at"], "left_semi")


def ring_size_as_of(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payment: size of its user's ring when it arrived, links it creates included, capped."""
    thresholds = growth_thresholds(transactions, cfg)
    rows = (transactions.dropDuplicates(["id", "created_at"])
            .select("id", "created_at", "user_id", "seq", F.unix_micros("created_at").alias("us")))
    joined = salted_join(rows, thresholds, ["user_id"], "left", cfg.salt_buckets, ["id"])
    return joined.select(F.col("id").alias("transaction_id"), "created_at", "user_id",
                         ring_size_at(F.col("thresholds"), position("us", "seq"), cfg.ring_size_cap)
                         .alias("ring_size"))


def ring_score(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    sized = ring_size_as_of(transactions, cfg)
    return sized.select("transaction_id", "created_at", "ring_size",
                        S.ring_score(F.col("ring_size"), cfg).alias("ring_score"))


def ring_growth_timeline(transactions: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user and size k = 2..cap: the arrival at which the user's ring first held k members."""
    thresholds = growth_thresholds(transactions, cfg)
    steps = thresholds.select("user_id", F.posexplode("thresholds").alias("i", "p"))
    return steps.select("user_id", (F.col("i") + 2).cast("int").alias("size_reached"),
                        F.timestamp_micros(F.col("p.us")).alias("reached_at"),
                        F.col("p.seq").alias("reached_seq"))


def flagged_transactions(transactions: DataFrame, users: DataFrame, threshold=None,
                         cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments whose composite score as of arrival reaches the threshold (default the flag threshold)."""
    f = scored_features(transactions, users, cfg)
    limit = F.lit(cfg.flag_threshold if threshold is None else threshold)
    return f.where(F.col("composite_score") >= limit).select(
        F.col("id").alias("transaction_id"), "created_at", "user_id", "amount", "merchant_category", "country",
        "velocity_score", "deviation_score", "ring_score", "composite_score")


def risk_band(scores: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label scored payments safe, suspect or fraud from their composite score."""
    return scores.select("transaction_id", "created_at", "composite_score",
                         S.risk_band(F.col("composite_score"), cfg).alias("band"))


def score_increment(transactions: DataFrame, users: DataFrame, cut: int,
                    cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score only the payments with ``seq > cut`` against all stored history (``seq <= cut``).

    History comes first in arrival order, then the new rows by
    ``(created_at, seq)``: baselines, novelty and links of a new row see all
    history, even history dated after it, while its trailing windows still end
    at its own time.  History rows are not returned.
    """
    is_new, us = F.col("seq") > F.lit(cut), F.unix_micros("created_at")
    rows = transactions.withColumn("tie", is_new.cast("int"))
    history = transactions.where(~is_new)
    totals = ledger(history).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("h_n"), F.sum("amount").alias("h_sum"),
        F.sum(F.col("amount") * F.col("amount")).alias("h_sumsq"),
        F.min(us).alias("h_first_us"))
    seen = seen_values(history)
    # history from before the first new row's windows counts in the totals only
    first = F.lit(transactions.where(is_new).agg(F.min(us)).first()[0]).cast("long")
    near = rows.where(is_new | (us >= first - cfg.longest_window_us))
    pos_cols = ("tie", "us", "seq")
    thresholds = growth_thresholds(rows.withColumn("us", us), cfg, pos_cols)
    user_level = homes(users).join(thresholds, "user_id", "full")
    events = arrival_events(near, tie=F.col("tie"), scored=is_new)
    f = arrival_features(events, cfg, user_level, totals, seen)
    f = add_scores(f, cfg, pos_cols=pos_cols)
    return f.select(F.col("id").alias("transaction_id"), "created_at", "user_id", *SCORE_COLUMNS)


def rescore_snapshot(transactions: DataFrame, users: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Velocity and deviation as a later re-run computes them: every other row of the user counts."""
    f = snapshot_features(arrival_events(transactions), cfg, homes(users))
    f = add_scores(f, cfg, with_ring=False)
    return f.select(F.col("id").alias("transaction_id"), "created_at", "velocity_score", "deviation_score")
