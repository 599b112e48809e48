"""Normalize numbers in JSON text so that Spark parses them without losing precision.

Spark parses plain decimals of up to 38 digits exactly. Other numbers become doubles, which guarantee 15 digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    rpad,
    rtrim,
    struct,
    transform,
    when,
)

from lorelake.functions.arrays import let

_DECIMAL_DIGITS = 38
_DOUBLE_DIGITS = 15
_DOUBLE_EXPONENT = 300
_NUMBER_PATTERN = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?\z"
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^-"\d]++|.'


def expand_exponents(json: Column | str) -> Column:
    """Expand scientific notation for numbers that fit a decimal; return null if any number would lose precision."""

    def rewrite_numbers(text: Column) -> Column:
        tokens = transform(
            regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _expand_exponent
        )
        joined = let(
            tokens, lambda parts: when(forall(parts, isnotnull), array_join(parts, ""))
        )
        return when(
            text.rlike(rf"\d[eE]|[\d.]{{{_DECIMAL_DIGITS}}}"), joined
        ).otherwise(text)

    return let(col(json) if isinstance(json, str) else json, rewrite_numbers)


def _expand_exponent(token: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        regexp_extract(token, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    significand = ltrim(concat(integer_part, fraction), lit("0"))
    exponent_value = when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))

    def format_number(digits: Column, point_position: Column) -> Column:
        """Format the number ``0.<digits> * 10 ** point_position``."""
        num_digits = length(digits)
        plain_decimal = (
            when(
                point_position <= 0,
                concat(lit("0."), lpad(digits, num_digits - point_position, "0")),
            )
            .when(point_position >= num_digits, rpad(digits, point_position, "0"))
            .otherwise(overlay(digits, lit("."), point_position + 1, 0))
        )
        return (
            when(num_digits == 0, "0")
            .when(point_position.isNull(), None)
            .when(
                greatest(num_digits, point_position) - least(point_position, lit(0))
                <= _DECIMAL_DIGITS,
                concat(sign, plain_decimal),
            )
            .when(
                (num_digits <= _DOUBLE_DIGITS)
                & (F.abs(point_position) <= _DOUBLE_EXPONENT),
                token,
            )
        )

    parts = struct(
        rtrim(significand, lit("0")),
        length(significand) - length(fraction) + exponent_value,
    )
    return when(
        token.rlike(_NUMBER_PATTERN),
        let(parts, lambda fields: format_number(fields["col1"], fields["col2"])),
    ).otherwise(token)
