"""Strict number parsing, zero-padded ids and exact averages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    count,
    greatest,
    length,
    lit,
    lower,
    lpad,
    when,
)


def parse_integer(text: Column, data_type: str = "int", signed: bool = True) -> Column:
    """Parse a string of digits as an integer. Returns null on overflow or for other input, such as ``3.0``."""
    return when(
        text.rlike(r"\A[+-]?[0-9]+\z" if signed else r"\A[0-9]+\z"),
        text.try_cast(data_type),
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true``/``1`` and ``false``/``0`` as booleans, ignoring case. Returns null for other input."""
    lowercased = lower(text)
    return when(lowercased.isin("true", "1"), True).when(
        lowercased.isin("false", "0"), False
    )


def format_padded_id(prefix: str, number: Column, width: int = 4) -> Column:
    """Format an id as ``prefix`` plus the number zero-padded to at least ``width`` digits: T0007, T9999, T10000."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def truncated_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers as decimal(38,6), truncating toward zero. Returns null if the divisor is zero."""
    millionths = call_function(
        "div", dividend.cast("decimal(30,0)") * 1_000_000, when(divisor != 0, divisor)
    )
    return (millionths.cast("decimal(20,0)") * lit(Decimal("0.000001"))).cast(
        "decimal(38,6)"
    )


def truncated_mean(column: str) -> Column:
    """Aggregate integers to their mean, truncated to six decimal places. Spark's ``avg`` may round up instead."""
    return truncated_ratio(F.sum(column), count(column))
