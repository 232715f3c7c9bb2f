"""Engagement strength of an event type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type -> engagement weight.  Matching is exact and case-sensitive; any
# other value, null included, has no weight.
EVENT_WEIGHTS = {"save": 3, "close_up": 2, "click": 1, "hide": -1}


def weight_of(type_col: Column | str, weights: dict[str, int] | None = None) -> Column:
    """The weight of an event type, or null for a type that is not listed."""
    weights = EVENT_WEIGHTS if weights is None else weights
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for name, w in weights.items():
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.cast("bigint")
