"""Counts from occupancy strings such as ``3 / 8``, and the rates that reports derive from them.

The first number is stored as ``spots_available``. It means booked spots on some sites and free
spots on others, so every report states which interpretation it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_SEPARATOR = " / "


def count_pct() -> Column:
    """Return the count as an unclamped percentage of capacity; null without a count or capacity.

    This is the fill rate if the count is booked spots, and the availability if it is free spots.
    """
    return F.try_divide(F.col("spots_available") * 100.0, F.col("capacity"))


def remaining_places() -> Column:
    """Return capacity minus ``spots_available``."""
    return F.col("capacity").cast("bigint") - F.col("spots_available")


def booking_rate() -> Column:
    """Return the percentage of spots booked, interpreting the count as free spots."""
    return F.try_divide(remaining_places() * 100.0, F.col("capacity"))


def has_counts() -> Column:
    """Return whether a row has a non-null count and a positive capacity."""
    return (F.col("capacity") > 0) & F.col("spots_available").isNotNull()
