"""Recency, frequency and monetary (RFM) scoring and segmentation rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr

from patronage.functions.labels import first_matching_label

VIP = "VIP High-Spender"
AT_RISK = "At Risk"

LOW, HIGH, ANY = (1, 2), (3, 4), (1, 2, 3, 4)
ALL_SCORES = tuple(product(ANY, repeat=3))

# Allowed R, F and M scores for each marketing segment. The first matching rule applies.
SEGMENT_RULES = {
    VIP: (HIGH, HIGH, HIGH),
    "Frequent Bargain Buyer": (ANY, HIGH, LOW),
    "New Potential": ((4,), LOW, ANY),
    "One-Time Big Purchase": (ANY, (1,), HIGH),
    AT_RISK: (LOW, LOW, ANY),
    "Opportunity Segment": (ANY, ANY, ANY),
}
SEGMENTS = tuple(SEGMENT_RULES)

# Placeholder segment for orders with no known customer and for customers not yet scored.
NO_SEGMENT = "none"


def quartile(value: Column, cut_points: Sequence[Column]) -> Column:
    """Return the quartile, from 1 (lowest) to 4 (highest or null).

    A value equal to a cut point falls in the lower quartile, so ties always get the same score.
    """
    return first_matching_label(
        {score: value <= cut for score, cut in enumerate(cut_points, 1)}, default=4
    )


def recency_score(recency: Column, cut_points: Sequence[Column]) -> Column:
    """Score recency from 4 (most recent quartile) to 1 (least recent or no purchase date)."""
    return 5 - quartile(recency, cut_points)


def score_code(r: Column, f: Column, m: Column) -> Column:
    """Concatenate the R, F and M scores into a code such as ``413``."""
    return (100 * r + 10 * f + m).cast("string")


def get_segment(*scores: int) -> str:
    """Return the segment for the given R, F and M scores."""
    return next(
        name
        for name, rule in SEGMENT_RULES.items()
        if all(score in allowed_scores for score, allowed_scores in zip(scores, rule))
    )


def segment(r: Column, f: Column, m: Column) -> Column:
    """Look up the segment in a constant array of all 64 precomputed ``get_segment`` results."""
    segments_sql = ", ".join(f"'{get_segment(*scores)}'" for scores in ALL_SCORES)
    return expr(f"array({segments_sql})")[16 * (r - 1) + 4 * (f - 1) + (m - 1)]
