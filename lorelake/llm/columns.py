"""Column expressions shared by the corpus operators, and helpers for adding their results to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    concat,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lorelake.functions.text import null_to_empty

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches an absolute URL, capturing its host, port, path and query.
_URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL without a leading ``www.``, or null if it has no host."""
    return nullif(
        regexp_replace(
            lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\d*\.|\.$", ""
        ),
        lit(""),
    )


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts a domain's pages together: ``com,example,blog)/a?x=1&y=2``.

    The scheme, user info, default ports and fragment are removed, the URL is lowercased, and query
    parameters are sorted. Nulls and values without a host produce an empty key.
    """
    port, path, query = (
        lower(regexp_extract(url, _URL_PATTERN, group)) for group in (2, 3, 4)
    )
    return null_to_empty(
        concat(
            array_join(reverse(split(extract_host(url), r"\.")), ","),
            regexp_replace(port, "^:(80|443)?$", ""),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise("?"),
            array_join(sort_array(split(query, "&")), "&"),
        )
    )


def null_safe_join_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so nulls match only other nulls."""
    return null_to_empty(concat(lit("="), value.cast("string")))


def slice_by_index(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` elements from the zero-based index ``start``.

    Avoids ``slice``, which copies the entire array first when used inside a lambda.
    """
    return transform(
        array_repeat(start, length.cast("int")),
        lambda base, offset: values[base + offset],
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names.

    The struct is emitted by a generator so the optimizer can't inline its computation into downstream filters.
    """
    temp_col = "_" * (1 + max(map(len, df.columns)))
    exploded = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded.withColumns(
        {
            name: exploded[temp_col][name]
            for name in exploded.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_row(df: DataFrame, struct_col: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_row` and add a struct's fields using :func:`with_struct_fields`."""
    temp_col = "_" * (1 + max(map(len, df.schema["row"].dataType.names)))
    return with_struct_fields(
        df.select("row.*", struct_col.alias(temp_col)), col(temp_col)
    ).drop(temp_col)
