"""Aggregation and ratio helpers that give all reports consistent null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def totals(*column_names: str) -> list[Column]:
    """Return a null-safe sum of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning null when the divisor is 0."""
    return F.try_divide(dividend, divisor)


def array_median(values: Column) -> Column:
    """Return the median of a non-empty numeric array, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, ((size - 1) / 2).cast("int"))
        + F.get(sorted_values, (size / 2).cast("int"))
    ) / 2
