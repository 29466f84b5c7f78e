"""Column expressions of the risk model.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so the scores are computed inside whole-stage code
generation with no Python on the executors.  Batch and streaming jobs share
these expressions.

Rounding follows the model exactly: each factor is rounded half up to two
places from its exact value, and the composite is computed in decimal from the
rounded factors.  Factors are computed in double and snapped to twelve decimal
places before rounding, which absorbs the binary error of values such as
0.255 that should round up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import MICROS_PER_DAY, ScoringConfig
from riskloom.schemas import SCORE


def round_half_up_2(x: Column) -> Column:
    """Round a double to two places, half up on its exact decimal value."""
    return F.round(x.cast("decimal(18,12)"), 2).cast(SCORE)


def clamp01(x: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))


def daily_rate(count_h: Column, span_us: Column) -> Column:
    """Payments per fractional day since the first one, with a one-day floor."""
    days = span_us.cast("double") / F.lit(float(MICROS_PER_DAY))
    return count_h.cast("double") / F.greatest(F.lit(1.0), days)


def velocity_score(cnt_10m: Column, cnt_1h: Column, cnt_24h: Column, sum_1h: Column,
                   daily: Column, prior_count: Column, prior_sum: Column, prior_mean: Column,
                   cfg: ScoringConfig) -> Column:
    """Velocity factor in [0, 1]; null when the earlier amounts average exactly zero."""
    base = F.when(prior_count == 0, F.lit(cfg.default_baseline)).otherwise(prior_mean)
    freq = (cnt_10m.cast("double") / cfg.freq_10m_divisor
            + cnt_1h.cast("double") / cfg.freq_1h_divisor
            + cnt_24h.cast("double") / F.greatest(F.lit(cfg.daily_rate_multiplier) * daily,
                                                  F.lit(cfg.daily_rate_floor)))
    vol = F.try_divide(sum_1h.cast("double"), F.lit(cfg.volume_baseline_multiplier) * base)
    raw = F.lit(cfg.velocity_freq_weight) * freq + F.lit(cfg.velocity_vol_weight) * vol
    zero_baseline = (prior_count > 0) & (prior_sum == 0)
    return F.when(zero_baseline, F.lit(None).cast(SCORE)).otherwise(round_half_up_2(clamp01(raw)))


def amount_zscore(amount: Column, prior_count: Column, prior_mean: Column, prior_stddev: Column) -> Column:
    """Distance of the amount from the earlier amounts, in standard deviations.

    Falls back to the relative difference from the mean when there is no spread,
    and to 0 when the mean is not positive.
    """
    a = amount.cast("double")
    m = F.when(prior_count > 0, prior_mean).otherwise(F.lit(0.0))
    sd = F.coalesce(prior_stddev, F.lit(0.0))
    diff = F.abs(a - m)
    return (F.when(sd != 0, diff / sd)
            .when(m > 0, diff / m)
            .otherwise(F.lit(0.0)))


def deviation_score(zscore: Column, new_country: Column, new_category: Column, cfg: ScoringConfig) -> Column:
    raw = (F.lit(cfg.deviation_amount_weight) * F.least(F.lit(1.0), zscore / cfg.zscore_cap)
           + F.lit(cfg.deviation_country_weight) * new_country.cast("double")
           + F.lit(cfg.deviation_category_weight) * new_category.cast("double"))
    return round_half_up_2(raw)


def ring_score(ring_size: Column, cfg: ScoringConfig) -> Column:
    """0.70, 0.80, 0.90, 1.00 for rings of 2, 3, 4, 5+ users; 0 outside a ring."""
    ladder = (F.lit(cfg.ring_base_score)
              + F.lit(cfg.ring_step_score) * (ring_size - F.lit(cfg.ring_min_size)).cast("decimal(10,0)"))
    return (F.when(ring_size >= cfg.ring_min_size, F.least(F.lit(Decimal("1.00")), ladder))
            .otherwise(F.lit(Decimal("0.00")))).cast(SCORE)


def composite_score(velocity: Column, deviation: Column, ring: Column, cfg: ScoringConfig) -> Column:
    """Weighted sum of the rounded factors, in exact decimal arithmetic, rounded half up."""
    wv, wd, wr = (F.lit(w) for w in cfg.composite_weights)
    return F.round(velocity * wv + deviation * wd + ring * wr, 2).cast(SCORE)


def flagged(composite: Column, cfg: ScoringConfig) -> Column:
    return composite >= F.lit(cfg.flag_threshold)


def risk_band(composite: Column, cfg: ScoringConfig) -> Column:
    """'safe', 'suspect' or 'fraud'; a missing score counts as 0."""
    c = F.coalesce(composite, F.lit(Decimal("0.00")))
    return (F.when(c < F.lit(cfg.band_safe_below), F.lit("safe"))
            .when(c < F.lit(cfg.band_suspect_below), F.lit("suspect"))
            .otherwise(F.lit("fraud")))
