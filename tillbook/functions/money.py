"""Exact monetary arithmetic. Amounts are integer minor units (hundredths) and never use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *-?\d+(\.\d+)? *\z"
_INTEGER_PATTERN = r"^-?\d+\z"


def from_decimal_text(text: Column) -> Column:
    """Parse a decimal string such as ``19.99`` into minor units, rounding half away from zero.

    Invalid input and 64-bit overflow return null.
    """
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        (text.try_cast("decimal(21,2)") * 100).try_cast("bigint"),
    )


def parse_minor_units(text: Column) -> Column:
    """Parse a string that is already in minor units, such as ``1999``. Invalid input returns null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def basis_points(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` in basis points, rounded down. ``denominator`` must be positive."""
    scaled = numerator.cast("decimal(20,0)") * 10_000
    return ((scaled - F.pmod(scaled, denominator)) / denominator).try_cast("bigint")
