"""Weight of a click from the lag between impression and conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lag thresholds in seconds and the weight of lags below each, in ascending order;
# lags at or above the last threshold weigh 1.
LAG_WEIGHTS = [(86400, 10), (132800, 6), (259200, 4), (604800, 2)]
LONG_LAG_WEIGHT = 1


def lag_weight(lag: Column, thresholds=LAG_WEIGHTS, otherwise: int = LONG_LAG_WEIGHT) -> Column:
    """Weight class of a lag in seconds; a lag equal to a threshold falls in the next class."""
    expr = None
    for limit, weight in thresholds:
        cond = lag < F.lit(limit)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(otherwise)).cast("int")
