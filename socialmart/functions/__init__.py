"""Column expressions shared by the operators: change tests, scores, ordering, instants."""

from socialmart.functions.columns import (
    DEFAULT_WEIGHTS,
    at,
    changed,
    engagement_order,
    row_digest,
    weighted_score,
)

__all__ = [
    "DEFAULT_WEIGHTS",
    "at",
    "changed",
    "engagement_order",
    "row_digest",
    "weighted_score",
]
