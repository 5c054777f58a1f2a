"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number; false for null, NaN and infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(*names: str) -> Column:
    """Return true if all the named columns are finite. The result is never null."""
    conditions = (
        f"`{n}` IS NOT NULL AND abs(double(`{n}`)) < double('inf')" for n in names
    )
    return F.expr(" AND ".join(conditions))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def distance_bucket(miles: Column | str, edges: tuple[float, float] = (2, 8)) -> Column:
    """Bucket by ``edges`` into 'short', 'medium' or 'long'; NaN is 'long' and null is 'unknown'."""
    miles = as_column(miles)
    short_limit, medium_limit = edges
    return (
        F.when(miles < short_limit, "short")
        .when(miles < medium_limit, "medium")
        .when(miles.isNotNull(), "long")
        .otherwise("unknown")
    )
