"""Predicates and conversions for numeric values that may be null, NaN, infinite or stored as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tickweave.functions import ColumnOrName, as_column

# A cast alone would also accept Java numeric literals such as 12f, 3d and 0x1p4.
_NUMBER_PATTERN = (
    r"^ *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity)) *\z"
)


def is_finite(number: ColumnOrName) -> Column:
    """Check whether ``number`` is finite. Also false for NaN, which Spark sorts above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: ColumnOrName) -> Column:
    """Check whether ``number`` is finite and greater than zero."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Return ``number`` as a double if it is finite, otherwise null."""
    return when(is_finite(number), as_column(number).cast("double"))


def positive_or_null(number: ColumnOrName) -> Column:
    """Return ``number`` as a double if it is finite and greater than zero, otherwise null."""
    return when(is_positive(number), as_column(number).cast("double"))


def is_numeric_string(text: ColumnOrName) -> Column:
    """Check whether ``text`` is in decimal or scientific notation, or is NaN or infinity. Ignores outer spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_number(text: ColumnOrName, number_type: str = "double") -> Column:
    """Parse ``text`` as ``number_type``, returning null if it is not a valid number."""
    return when(is_numeric_string(text), as_column(text).try_cast(number_type))


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    old = as_column(old)
    return try_divide(100 * (as_column(new) - old), old)
