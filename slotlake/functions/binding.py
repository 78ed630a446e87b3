"""Naming a value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is named inside an array function is otherwise computed for each element,
    and one in the branches of a condition each time that it is named.
    """
    return F.transform(F.array(value), body)[0]
