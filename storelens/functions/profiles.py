"""Reception-profile and retention-quadrant classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify_profile(
    peak_ccu: Column,
    satisfaction: Column,
    threshold: Column,
    high: float = 0.90,
    low: float = 0.50,
) -> Column:
    """Five-way reception profile.

    Satisfaction ``>= high`` is a Blockbuster above the popularity threshold
    and a Hidden Gem at or below it; satisfaction ``< low`` is Polarized above
    and Disappointing at or below; anything else, NULL included, is Mainstream.
    """
    popular = peak_ccu > threshold
    return (
        F.when((satisfaction >= high) & popular, F.lit("Blockbuster"))
        .when(satisfaction >= high, F.lit("Hidden Gem"))
        .when((satisfaction < low) & popular, F.lit("Polarized"))
        .when(satisfaction < low, F.lit("Disappointing"))
        .otherwise(F.lit("Mainstream"))
    )


def quadrant_name(high_retention: Column, high_intensity: Column) -> Column:
    """'high-high', 'high-low', 'low-high' or 'low-low' (retention-intensity)."""
    r = F.when(high_retention, F.lit("high")).otherwise(F.lit("low"))
    i = F.when(high_intensity, F.lit("high")).otherwise(F.lit("low"))
    return F.concat(r, F.lit("-"), i)
