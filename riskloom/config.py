"""Scoring parameters.

The defaults are the published rules of the risk model: the trailing windows of
the velocity score, the weights of the three factors, the ring score ladder and
the flag threshold.  Every job takes a ``ScoringConfig`` so that a team can try
other weights without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Default heatmap axes, in display order (countries down, categories across).
DEFAULT_COUNTRIES = ("USA", "GBR", "CAN", "IND", "DEU", "FRA", "AUS", "SGP", "JPN", "BRA")
DEFAULT_CATEGORIES = ("retail", "food", "electronics", "entertainment", "travel", "services", "transfer")


@dataclass(frozen=True)
class ScoringConfig:
    # Trailing windows of the velocity score, in microseconds: 10 minutes, 1 hour, 24 hours.
    window_10m_us: int = 10 * MICROS_PER_MINUTE
    window_1h_us: int = MICROS_PER_HOUR
    window_24h_us: int = MICROS_PER_DAY

    # Velocity: freq = cnt_10m / 4 + cnt_1h / 10 + cnt_24h / max(3 * daily, 15);
    # vol = sum_1h / (5 * base); velocity = 0.6 * freq + 0.4 * vol, clamped to [0, 1].
    default_baseline: float = 100.0
    freq_10m_divisor: float = 4.0
    freq_1h_divisor: float = 10.0
    daily_rate_multiplier: float = 3.0
    daily_rate_floor: float = 15.0
    volume_baseline_multiplier: float = 5.0
    velocity_freq_weight: float = 0.6
    velocity_vol_weight: float = 0.4

    # Deviation: 0.5 * min(1, z / 3) + 0.3 * new country + 0.2 * new category.
    zscore_cap: float = 3.0
    deviation_amount_weight: float = 0.5
    deviation_country_weight: float = 0.3
    deviation_category_weight: float = 0.2

    # Ring: size 2, 3, 4, 5+ scores 0.70, 0.80, 0.90, 1.00; no ring scores 0.
    ring_min_size: int = 2
    ring_base_score: Decimal = Decimal("0.70")
    ring_step_score: Decimal = Decimal("0.10")

    # Composite = 0.3 velocity + 0.4 deviation + 0.3 ring, exact decimal arithmetic.
    composite_weights: tuple[Decimal, Decimal, Decimal] = (Decimal("0.3"), Decimal("0.4"), Decimal("0.3"))
    flag_threshold: Decimal = Decimal("0.75")

    # Risk bands of the live view: safe below 0.30, suspect below 0.75, fraud above.
    band_safe_below: Decimal = Decimal("0.30")
    band_suspect_below: Decimal = Decimal("0.75")

    # Width of the time buckets that split one user's history over several tasks.
    # Must be at least as long as the longest trailing window.  A row is copied into the
    # next bucket if a window reaches over the border, so in wide buckets few rows are.
    bucket_us: int = 28 * MICROS_PER_DAY

    # Number of salt values used to spread hot keys over tasks in skew-prone joins.
    salt_buckets: int = 16

    @property
    def window_widths(self) -> dict[str, int]:
        return {"10m": self.window_10m_us, "1h": self.window_1h_us, "24h": self.window_24h_us}

    @property
    def longest_window_us(self) -> int:
        return max(self.window_widths.values())

    @property
    def ring_size_cap(self) -> int:
        """Smallest ring size whose score reaches 1.00; larger rings score the same."""
        size = self.ring_min_size
        while self.ring_base_score + self.ring_step_score * (size - self.ring_min_size) < Decimal("1.00"):
            size += 1
        return size


DEFAULT_CONFIG = ScoringConfig()
