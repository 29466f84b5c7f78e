"""Per-payment features as of arrival: trailing activity, amount baseline, novelty.

A payment is scored against the rows of its user that arrived before it.  The
natural plan, one window partitioned by user, puts a very active user on a
single task.  Here each user's history is cut into time buckets of
``cfg.bucket_us`` and the work is partitioned by ``(user_id, bucket)``:

* trailing windows (10 minutes, 1 hour, 24 hours) only look back one longest
  window, so each row is also copied, as context, into the following buckets
  it can reach; a running total minus a range-frame total then counts exactly
  the rows in ``[t - w, t]`` that arrived at or before the row;
* running totals over the whole history (count, sum, sum of squares) are the
  in-bucket running total plus an offset summed over the earlier buckets, read
  from a small per-(user, bucket) table;
* first use of a country or category is the first row of its (user, value)
  pair, found by a map-side-combined ``min`` and handed back per bucket.

The deduplication, the windows and the final join share the partitioning by
``(user_id, bucket)``.  Offsets and first uses read the ledger again, with
fewer columns and without context copies.  Repeated rows change no minimum, so
first uses are grouped before anything is shuffled.

Input rows need ``id, user_id, us, seq, tie, amount, country,
merchant_category, scored``.  ``us`` is ``created_at`` in microseconds.
Rows are ordered for windows by ``(us, tie, seq)``; ``tie`` lets stored history
come before new rows of the same instant.  Only rows with ``scored`` true are
returned; the others serve as context for the trailing windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import ScoringConfig

PART = ["user_id", "pbucket"]


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def position(*cols: str) -> Column:
    """Arrival position of a row, an orderable struct."""
    return F.struct(*[F.col(c) for c in cols])


def bucketed_rows(events: DataFrame, cfg: ScoringConfig, context: bool = True) -> DataFrame:
    """Rows partitioned by (user_id, bucket), by default with context copies for the trailing windows.

    Duplicated deliveries, which agree on ``(id, us)``, are kept once.
    """
    bucket = floor_div(F.col("us"), cfg.bucket_us)
    last = floor_div(F.col("us") + F.lit(cfg.longest_window_us), cfg.bucket_us) if context else bucket
    rows = (events
            .withColumn("bucket", bucket)
            .withColumn("pbucket", F.explode(F.sequence(bucket, last)))
            .withColumn("is_ctx", (F.col("pbucket") != F.col("bucket")) | ~F.col("scored")))
    return (rows.repartition(*PART)
            .dropDuplicates(["user_id", "pbucket", "id", "us"]))


def running_totals(rows: DataFrame) -> DataFrame:
    """In-bucket running count, sum and sum of squares of the rows before each scored row."""
    before = Window.partitionBy(*PART).orderBy("us", "tie", "seq").rowsBetween(Window.unboundedPreceding, -1)
    own, zero = rows.where(~F.col("is_ctx")), F.lit(0)
    return own.withColumns({
        "n_in": F.count(F.lit(1)).over(before),
        "s_in": F.coalesce(F.sum("amount").over(before), zero),
        "q_in": F.coalesce(F.sum(F.col("amount") * F.col("amount")).over(before), zero)})


def trailing_activity(rows: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Trailing counts and sums plus in-bucket running totals, for scored rows only."""
    ordered = Window.partitionBy(*PART).orderBy("us", "tie", "seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    by_time = Window.partitionBy(*PART).orderBy("us")
    own = ~F.col("is_ctx")
    amount = F.col("amount")
    cols = {
        "_cum_cnt": F.count(F.lit(1)).over(upto),
        "_cum_sum": F.sum(amount).over(upto),
        "_n_in": F.count(F.when(own, F.lit(1))).over(before),
        "_s_in": F.sum(F.when(own, amount)).over(before),
        "_q_in": F.sum(F.when(own, amount * amount)).over(before),
    }
    for name, width in cfg.window_widths.items():
        older = by_time.rangeBetween(Window.unboundedPreceding, -(width + 1))
        cols[f"_older_cnt_{name}"] = F.count(F.lit(1)).over(older)
        cols[f"_older_sum_{name}"] = F.sum(amount).over(older)
    out = rows.withColumns(cols).where(own)
    derived = {}
    for name in cfg.window_widths:
        derived[f"cnt_{name}"] = F.col("_cum_cnt") - F.col(f"_older_cnt_{name}")
        derived[f"sum_{name}"] = (F.col("_cum_sum") - F.coalesce(F.col(f"_older_sum_{name}"), F.lit(0))
                                  ).cast("decimal(22,2)")
    derived["n_in"] = F.col("_n_in")
    derived["s_in"] = F.coalesce(F.col("_s_in"), F.lit(0))
    derived["q_in"] = F.coalesce(F.col("_q_in"), F.lit(0))
    out = out.withColumns(derived)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def bucket_offsets(rows: DataFrame) -> DataFrame:
    """Per (user, bucket): totals of all earlier buckets and the user's first time."""
    own = rows.where(~F.col("is_ctx"))
    per_bucket = own.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n_b"),
        F.sum("amount").alias("s_b"),
        F.sum(F.col("amount") * F.col("amount")).alias("q_b"),
        F.min("us").alias("min_us_b"),
    )
    by_user = Window.partitionBy("user_id")
    earlier = by_user.orderBy("pbucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *PART,
        F.coalesce(F.sum("n_b").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("s_b").over(earlier), F.lit(0)).alias("s_before"),
        F.coalesce(F.sum("q_b").over(earlier), F.lit(0)).alias("q_before"),
        F.min("min_us_b").over(by_user).alias("first_us"),
    )


FIRST_USE_KINDS = (("country", "country"), ("category", "merchant_category"))


def first_use_positions(events: DataFrame, cfg: ScoringConfig, seen: DataFrame | None = None,
                        kinds: tuple[tuple[str, str], ...] = FIRST_USE_KINDS) -> DataFrame:
    """Per (user, bucket): positions of rows that are the user's first with their country or category.

    Countries and categories are stacked into one (kind, value) column so a
    single grouped aggregate serves both.  ``seen`` optionally lists
    (user_id, kind, value) triples already used in stored history; those
    values are never new.  Returns ``first_country_pos`` and
    ``first_merchant_category_pos`` arrays.
    """
    stacked = events.where("scored").select("user_id", position("us", "seq").alias("p"), F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in kinds
    ])).alias("kv"))
    firsts = stacked.groupBy("user_id", "kv.kind", "kv.value").agg(F.min("p").alias("p"))
    if seen is not None:
        firsts = firsts.join(seen, ["user_id", "kind", "value"], "left_anti")
    return firsts.groupBy("user_id", floor_div(F.col("p.us"), cfg.bucket_us).alias("pbucket")).agg(*[
        F.collect_list(F.when(F.col("kind") == kind, F.col("p"))).alias(f"first_{column}_pos")
        for kind, column in kinds])


def seen_values(history: DataFrame) -> DataFrame:
    """(user_id, kind, value) triples used by stored history rows."""
    parts = [history.select("user_id", F.lit(kind).alias("kind"), F.col(column).alias("value"))
             for kind, column in FIRST_USE_KINDS]
    return parts[0].unionByName(parts[1]).distinct()


#: What :func:`arrival_features` can compute.
PARTS = frozenset({"windows", "totals", "country", "category"})


def arrival_features(events: DataFrame, cfg: ScoringConfig, user_level: DataFrame | None = None,
                     history: DataFrame | None = None, seen: DataFrame | None = None,
                     parts: frozenset[str] | set[str] = PARTS) -> DataFrame:
    """Features of every scored row as of its arrival.

    ``history`` optionally holds per-user totals of stored rows that arrived
    before every scored row (``user_id, h_n, h_sum, h_sumsq, h_first_us``), and
    ``seen`` the (user_id, kind, value) triples those rows used (see
    :func:`seen_values`).  ``user_level`` adds per-user columns (home country, ring
    thresholds) through the small per-bucket table, so the large side is not
    shuffled again.

    Returned columns: the input columns, the trailing ``cnt_*`` and ``sum_*``,
    ``prior_count, prior_sum, prior_sumsq, prior_mean, prior_stddev, count_h,
    first_us, first_country, first_category`` and the ``user_level`` columns.
    Each of ``parts`` reads and shuffles the ledger for itself; the columns of
    parts left out are null.
    """
    rows = bucketed_rows(events, cfg, context="windows" in parts)
    kinds = tuple(k for k in FIRST_USE_KINDS if k[0] in parts)
    per_bucket = []
    if "totals" in parts:
        per_bucket.append(bucket_offsets(bucketed_rows(events.where("scored"), cfg, context=False)))
    if kinds:
        per_bucket.append(first_use_positions(events, cfg, seen, kinds))
    if "windows" in parts:
        out = trailing_activity(rows, cfg)
    else:
        out = running_totals(rows) if "totals" in parts else rows.where(~F.col("is_ctx"))
    user_cols = [c for c in user_level.columns if c != "user_id"] if user_level is not None else []
    if per_bucket:
        ctx = per_bucket[0] if len(per_bucket) == 1 else per_bucket[0].join(per_bucket[1], PART, "left")
        for per_user in (history, user_level):
            if per_user is not None:
                ctx = ctx.join(per_user, "user_id", "left")
        out = out.join(ctx, PART, "left")

    here = position("us", "seq")
    out = out.withColumns({f"first_{kind}": F.coalesce(F.array_contains(F.col(f"first_{column}_pos"), here), F.lit(False))
                           for kind, column in kinds})
    if "totals" in parts:
        zero = F.lit(0)
        h_n, h_s, h_q = (F.coalesce(F.col(c), zero) if history is not None else zero for c in ("h_n", "h_sum", "h_sumsq"))
        n = (h_n + F.col("n_before") + F.col("n_in")).cast("long")
        s = (h_s + F.col("s_before") + F.col("s_in")).cast("decimal(38,2)")
        q = (h_q + F.col("q_before") + F.col("q_in")).cast("decimal(38,4)")
        first_us = F.col("first_us") if history is None else F.least(F.col("h_first_us"), F.col("first_us"))
        out = out.withColumns({"prior_count": n, "prior_sum": s, "prior_sumsq": q, "count_h": n + 1, "first_us": first_us})
        out = out.withColumns({
            "prior_mean": F.when(F.col("prior_count") > 0, F.col("prior_sum").cast("double") / F.col("prior_count")),
            "prior_stddev": sample_stddev(F.col("prior_count"), F.col("prior_sum"), F.col("prior_sumsq")),
        })
    types = {"prior_count": "long", "prior_sum": "decimal(38,2)", "prior_sumsq": "decimal(38,4)", "prior_mean": "double",
             "prior_stddev": "double", "count_h": "long", "first_us": "long", "first_country": "boolean", "first_category": "boolean"}
    types = {f"cnt_{w}": "long" for w in cfg.window_widths} | {f"sum_{w}": "decimal(22,2)" for w in cfg.window_widths} | types
    out = out.withColumns({c: F.lit(None).cast(t) for c, t in types.items() if c not in out.columns})
    return out.select(*events.columns, *types, *user_cols)


def sample_stddev(n: Column, s: Column, q: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; null below two rows.

    The numerator ``n * q - s * s`` is exact in decimal, so there is no
    cancellation error; sums too large for a decimal raise an overflow error.
    """
    nd = n.cast("double")
    numer = (n.cast("decimal(20,0)") * q - s * s).cast("double")
    var = F.greatest(F.lit(0.0), numer / (nd * (nd - F.lit(1.0))))
    return F.when(n >= 2, F.sqrt(var))


def sole_use_positions(rows: DataFrame) -> DataFrame:
    """Per (user, bucket): positions of rows whose country or category the user used in no other row."""
    own = rows.where(~F.col("is_ctx"))
    stacked = own.select("user_id", F.struct("pbucket", "us", "seq").alias("p"), F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in FIRST_USE_KINDS])).alias("use"))
    sole = stacked.groupBy("user_id", "use.kind", "use.value").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("p")).where("n = 1")
    here = F.struct("p.us", "p.seq")
    return sole.groupBy("user_id", F.col("p.pbucket").alias("pbucket")).agg(*[
        F.collect_list(F.when(F.col("kind") == kind, here)).alias(f"sole_{column}_pos") for kind, column in FIRST_USE_KINDS])


def whole_history(rows: DataFrame) -> DataFrame:
    """Per (user, bucket): the user's totals over all buckets."""
    per_bucket = rows.where(~F.col("is_ctx")).groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.sum(F.col("amount") * F.col("amount")).alias("q"),
        F.min("us").alias("first"))
    user = Window.partitionBy("user_id")
    return per_bucket.select(*PART, F.sum("n").over(user).alias("a_n"), F.sum("s").over(user).alias("a_sum"),
                             F.sum("q").over(user).alias("a_sumsq"), F.min("first").over(user).alias("first_us"))


def snapshot_features(events: DataFrame, cfg: ScoringConfig, user_level: DataFrame | None = None) -> DataFrame:
    """Features of every row against the user's whole history, past and future rows alike.

    Trailing windows take every row of the user in ``[t - w, t]``, including
    equal-time rows in any order; the baseline is every other row of the
    user; a country or category is new when no other row of the user has it.
    """
    rows = bucketed_rows(events, cfg)
    by_time = Window.partitionBy(*PART).orderBy("us")
    cols = {}
    for name, width in cfg.window_widths.items():
        frame = by_time.rangeBetween(-width, 0)
        cols[f"cnt_{name}"] = F.count(F.lit(1)).over(frame)
        cols[f"sum_{name}"] = F.coalesce(F.sum("amount").over(frame), F.lit(0)).cast("decimal(22,2)")
    activity = rows.withColumns(cols).where(~F.col("is_ctx"))
    ctx = whole_history(rows).join(sole_use_positions(rows), PART, "left")
    user_cols: list[str] = []
    if user_level is not None:
        user_cols = [c for c in user_level.columns if c != "user_id"]
        ctx = ctx.join(user_level, "user_id", "left")
    out = activity.join(ctx, PART, "left")
    a = F.col("amount")
    n = F.col("a_n") - 1
    s = (F.col("a_sum") - a).cast("decimal(38,2)")
    q = (F.col("a_sumsq") - a * a).cast("decimal(38,4)")
    here = position("us", "seq")
    out = out.withColumns({
        "prior_count": n.cast("long"),
        "prior_sum": s,
        "prior_sumsq": q,
        "count_h": F.col("a_n").cast("long"),
        "first_country": F.coalesce(F.array_contains(F.col("sole_country_pos"), here), F.lit(False)),
        "first_category": F.coalesce(F.array_contains(F.col("sole_merchant_category_pos"), here), F.lit(False)),
    })
    out = out.withColumns({
        "prior_mean": F.when(F.col("prior_count") > 0, F.col("prior_sum").cast("double") / F.col("prior_count")),
        "prior_stddev": sample_stddev(F.col("prior_count"), F.col("prior_sum"), F.col("prior_sumsq")),
    })
    keep = list(events.columns) + [f"cnt_{w}" for w in cfg.window_widths] + [f"sum_{w}" for w in cfg.window_widths]
    keep += ["prior_count", "prior_sum", "prior_sumsq", "prior_mean", "prior_stddev", "count_h", "first_us",
             "first_country", "first_category"] + user_cols
    return out.select(*keep)
