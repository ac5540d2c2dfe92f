"""Parsing and validation of numbers from external sources."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept Java literals such as "1.5d" and "0x1p3".
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite, using a range predicate that supports Parquet pushdown."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number with optional whitespace and exponent; return null if invalid."""
    text = to_column(text)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
