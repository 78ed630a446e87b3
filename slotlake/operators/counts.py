"""Normalise counts and occupancy strings to booked or free places, as a report requires.

``counts_free`` is a boolean column that is true when a row's source reports free places rather
than booked ones. Rows where it is null are left unchanged.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.occupancy import COUNT_SEPARATOR, remaining_places
from slotlake.functions.text import parse_int_part, pieces


@dataclass(frozen=True)
class CountMeaning:
    """The sources whose first occupancy number is known to be ``booked`` or ``free`` places."""

    booked: Collection[str] = ()
    free: Collection[str] = ()

    def __post_init__(self) -> None:
        if overlap := set(self.booked) & set(self.free):
            raise ValueError(
                f"{sorted(overlap)} cannot count both booked and free places"
            )

    def counts_free(self) -> Column:
        """Return whether a row's source reports free places, or null for an unlisted source."""
        source = F.col("source")
        return F.when(source.isin(*self.free), True).when(
            source.isin(*self.booked), False
        )


def convert_to_booked(df: DataFrame, counts_free: Column) -> DataFrame:
    """Convert ``occupancy``, or ``spots_available`` if that column is absent, to booked places.

    Values that need conversion become null unless both numbers are known and capacity is positive.
    """
    if "occupancy" in df.columns:
        col_name = "occupancy"
        occupancy = F.col("occupancy")
        count, capacity = (
            parse_int_part(occupancy, "/", index).cast("bigint") for index in (0, 1)
        )
        is_valid = (F.array_size(pieces(occupancy, "/")) == 2) & (capacity > 0)
        converted = F.when(
            is_valid, F.concat(capacity - count, F.lit(COUNT_SEPARATOR), capacity)
        )
    else:
        col_name = "spots_available"
        converted = F.when(F.col("capacity") > 0, remaining_places())
        converted = converted.try_cast(df.schema[col_name].dataType)
    return df.withColumn(
        col_name, F.when(counts_free, converted).otherwise(F.col(col_name))
    )


def convert_to_free(df: DataFrame, counts_free: Column) -> DataFrame:
    """Like :func:`convert_to_booked`, but convert to free places."""
    return convert_to_booked(df, ~counts_free)
