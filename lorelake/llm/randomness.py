"""Statistical tests for whether a token could be a uniformly random string, as column expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    position,
    regexp_count,
    replace,
    signum,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lorelake.functions.arrays import let, total

# Encoding name -> (token pattern, alphabet), from narrowest to widest. Single-case tokens without a
# digit are far more often words than keys, so they are tested against a mixed-case alphabet.
_BASE62 = digits + ascii_uppercase + ascii_lowercase
ENCODINGS = {
    "decimal": ("[0-9]+", digits),
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("[A-Z]*+[2-7][A-Z2-7]*", ascii_uppercase + "234567"),
    "base36": ("[a-z]*+[0-9][a-z0-9]*", digits + ascii_lowercase),
    "upper_base36": ("[A-Z]*+[0-9][A-Z0-9]*", digits + ascii_uppercase),
    "base62": ("[A-Za-z0-9]+", _BASE62),
    "base64": ("[A-Za-z0-9+/]+", _BASE62 + "+/"),
    "base64url": ("[A-Za-z0-9_-]+", _BASE62 + "-_"),
    "mixed_base64": ("[A-Za-z0-9+/_-]+", _BASE62 + "+/-_"),
}

# Keys with fewer bits can be brute-forced, so they are not issued in practice.
MIN_KEY_BITS = 64

# Lowercase vowels and consonants, uppercase vowels and consonants, and non-letters.
_CHARACTER_CLASSES = (
    "[aeiou]",
    "[a-z&&[^aeiou]]",
    "[AEIOU]",
    "[A-Z&&[^AEIOU]]",
    "[^A-Za-z]",
)


def detect_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that matches the token, or null if none does."""
    return coalesce(
        *(
            when(token.rlike(rf"\A{pattern}\z"), name)
            for name, (pattern, _) in ENCODINGS.items()
        )
    )


def capacity_bits(token: Column, encoding: Column) -> Column:
    """Return the maximum entropy, in bits, of a token of this length in the given encoding."""
    return F.round(F.length(token) * log2(F.length(_get_alphabet(encoding))), 6)


def battery(token: Column, encoding: Column) -> Column:
    """Run the randomness tests on a token of two or more characters and return a struct of p-values.

    A small p-value is evidence against randomness. ``symbols`` is a chi-squared test that all characters
    of the alphabet are equally likely. Short tokens have low expected counts, so ``kinds`` repeats the
    test on character classes (vowels, consonants and non-letters). ``runs`` is a runs test on the two
    halves of the alphabet, and ``serial`` tests for correlation between adjacent characters.
    """

    def run_tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        centred = transform(
            split(token, ""), lambda char: position(char, alphabet) - (size + 1) / 2
        )
        return let(
            centred,
            lambda values: struct(
                _symbol_uniformity_p_value(token, size).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("kinds"),
                _runs_test(values).alias("runs"),
                _serial_correlation_p_value(values, (size * size - 1) / 12).alias(
                    "serial"
                ),
            ),
        )

    return let(_get_alphabet(encoding), run_tests)


def chance(token: Column, encoding: Column) -> Column:
    """Return the Sidak-corrected minimum p-value of the tests, which is roughly uniform for random tokens."""
    min_p = let(
        battery(token, encoding),
        lambda p: least(p["symbols"], p["kinds"], p["runs"], p["serial"]),
    )
    return 1 - F.pow(1 - min_p, 4)


def _get_alphabet(encoding: Column) -> Column:
    entries = (
        lit(item)
        for name, (_, alphabet) in ENCODINGS.items()
        for item in (name, alphabet)
    )
    return create_map(*entries)[encoding]


def _symbol_uniformity_p_value(token: Column, alphabet_size: Column) -> Column:
    length = octet_length(token)
    counts = transform(
        array_distinct(split(token, "")),
        lambda char: length - F.length(replace(token, char)),
    )
    sum_of_squares = total(transform(counts, lambda count: F.pow(count, 2)), "double")
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(char_class: Column) -> Column:
        expected = (
            regexp_count(alphabet, char_class) / F.length(alphabet) * F.length(token)
        )
        return let(
            expected,
            lambda e: try_divide(F.pow(regexp_count(token, char_class) - e, 2), e),
        )

    class_terms = array_compact(
        array(*(chi_squared_term(lit(char_class)) for char_class in _CHARACTER_CLASSES))
    )
    return let(
        class_terms,
        lambda t: _chi_squared_tail(
            total(t, "double"), greatest(F.size(t) - 1, lit(1))
        ),
    )


def _runs_test(values: Column) -> Column:
    """Return the p-value of a runs test, computed from the serial correlation of the signs.

    Each new run makes one product of adjacent signs negative, so their sum determines the number of runs.
    """
    return let(
        transform(values, lambda value: signum(value)),
        lambda signs: _serial_correlation_p_value(signs, 1),
    )


def _serial_correlation_p_value(values: Column, variance: Column | float) -> Column:
    """Return the two-sided p-value for lag-1 serial correlation in zero-mean values."""
    n_pairs = F.size(values) - 1
    product_sum = total(
        transform(F.slice(values, 2, n_pairs), lambda value, i: value * values[i]),
        "double",
    )
    return 2 * _normal_tail(F.abs(product_sum) / (variance * sqrt(n_pairs)))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability to within 0.0002 (Page, 1977)."""
    return let(
        z_score,
        lambda z: 1 / (1 + exp(math.sqrt(8 / math.pi) * z * (1 + 0.044715 * z * z))),
    )
