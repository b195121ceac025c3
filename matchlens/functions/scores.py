"""Thresholds, risk tiers and formatting for cheating probabilities.

A probability of exactly 0.5 is not positive in summaries and metrics (:func:`is_positive`), but it is
flagged in reports and counts as suspect (:func:`is_flagged`, :func:`risk_tier`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers and the inclusive lower bounds of the top two.
TIERS = ("normal", "suspect", "certain")
SUSPECT_THRESHOLD = 0.5
CERTAIN_THRESHOLD = 0.7


def probability_of(model: str) -> Column:
    """Return the probability column that scoring produces for the given model."""
    return F.col(f"{model}_probability")


def is_positive(probability: Column, cut: float = SUSPECT_THRESHOLD) -> Column:
    """Return the predicted class: true if the probability is strictly above the threshold ``cut``."""
    return probability > cut


def is_flagged(probability: Column, cut: float = SUSPECT_THRESHOLD) -> Column:
    """Return true if the probability is at or above the threshold ``cut``."""
    return probability >= cut


def risk_tier(
    probability: Column,
    cuts: tuple[float, float] = (SUSPECT_THRESHOLD, CERTAIN_THRESHOLD),
) -> Column:
    """Return the risk tier name, or null for an unscored row."""
    normal, suspect, certain = TIERS
    return (
        F.when(probability < cuts[0], normal)
        .when(probability < cuts[1], suspect)
        .when(probability >= cuts[1], certain)
    )


def round_score(value: Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back. For example, 23/40 rounds to 0.57."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def percent_label(percent: Column) -> Column:
    """Format a percentage as a string such as ``15.63%``, preserving nulls."""
    return F.when(percent.isNotNull(), F.format_string("%.2f%%", percent))
