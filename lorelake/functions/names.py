"""Normalize names so that spelling variants compare as equal."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    split,
    trim,
)

# Stop words: vendor names and generic terms that do not help identify a product.
FILLER_WORDS = ("norvane", "zephrel", "service", "services", "database", "analytics")


def _keep_characters(text: Column, allowed_chars: str) -> Column:
    return trim(regexp_replace(text, f"[^{allowed_chars}]+", " "))


def claim_key(name: Column | str) -> Column:
    """Normalize a claim's name to a key. Preserves ``+``, ``#`` and ``.`` so C, C++ and C# remain distinct."""
    return _keep_characters(lower(name), "0-9a-z가-힣+#.")


def plain_form(name: Column | str) -> Column:
    """Lowercase a name, replace ``&`` with ``and``, and remove punctuation."""
    return _keep_characters(replace(lower(name), lit("&"), lit(" and ")), "0-9a-z가-힣")


def core_form(name: Column | str, filler_words: Sequence[str] = FILLER_WORDS) -> Column:
    """Apply :func:`plain_form` and remove the stop words in ``filler_words``."""
    return array_join(
        F.filter(split(plain_form(name), " "), lambda word: ~word.isin(*filler_words)),
        " ",
    )


def bare_form(name: Column | str) -> Column:
    """Lowercase a name and remove parenthesized text and punctuation."""
    return _keep_characters(
        regexp_replace(lower(name), r"\([^)]*\)", " "), "0-9a-z가-힣"
    )


def word_count(form: Column | str) -> Column:
    """Count the words in a normalized name."""
    return regexp_count(form, lit("[^ ]+"))
