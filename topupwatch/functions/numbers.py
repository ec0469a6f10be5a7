"""Parsing of numeric log fields and arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, format_number, lit, try_divide, when

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def as_column(col: Column | str) -> Column:
    """Return a Column given a Column or a column name."""
    return F.col(col) if isinstance(col, str) else col


def div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this is exact for 64-bit values."""
    return call_function("div", as_column(dividend), lit(divisor))


def is_valid_fee(col: Column | str) -> Column:
    """Check whether the string is a finite decimal number, ignoring leading and trailing spaces.

    A cast alone is too permissive: it also accepts ``NaN``, ``Infinity``, ``5d`` and hexadecimal.
    """
    col = as_column(col)
    return col.rlike(_DECIMAL_PATTERN) & (F.abs(col.try_cast("double")) < float("inf"))


def parse_fee(col: Column | str) -> Column:
    """Parse a fee as a double without scaling it. Return null if the fee is invalid."""
    return when(is_valid_fee(col), as_column(col).try_cast("double"))


def parse_int(col: Column | str) -> Column:
    """Parse a string as a 32-bit integer. Return null if it is malformed or out of range."""
    col = as_column(col)
    return when(col.rlike(_INTEGER_PATTERN), col.try_cast("int"))


def format_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio for the dashboards as a string from ``0.0`` to ``1.0``.

    The ratio is computed as a 32-bit float, and that exact value is rounded half-even,
    so 1/4 is ``0.2``, 9/20 is ``0.4`` and 19/20 is ``0.9``.
    """
    ratio = try_divide(
        as_column(numerator).cast("float"), as_column(denominator).cast("float")
    )
    return format_number(ratio.cast("float"), 1)


def sum_if(condition: Column | str, col: Column | str) -> Column:
    """Sum ``col`` over the rows matching ``condition``, counting all other rows as 0."""
    return F.sum(when(as_column(condition), as_column(col)).otherwise(0))


def decimal_sum(col: Column | str) -> Column:
    """Sum 64-bit integers exactly, returning ``decimal(38,0)``."""
    return F.sum(as_column(col).cast("decimal(28,0)"))


def decimal_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals so that ratios can be compared without overflow."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
