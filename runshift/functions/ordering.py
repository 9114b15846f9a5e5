"""Which metric point is a key's latest.

A run's metrics dictionary holds one value per key. Of a key's logged points the latest
is the greatest ``(step, logged_at, value)``: Spark orders struct fields left to right,
NULL below every value and NaN above +Infinity, which is exactly the rule wanted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_order() -> Column:
    return F.struct("step", "logged_at", "value")


def latest_point() -> Column:
    """Aggregate giving the latest point of each group as a struct (step, logged_at, value)."""
    return F.max(point_order())
