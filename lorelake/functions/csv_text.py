"""Parse and serialize RFC 4180 CSV stored in a string column.

Spark's CSV source assumes one header for all files and ``from_csv`` parses one record at a time. These
functions support documents that each have their own header and may contain line breaks in quoted fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from lorelake.functions.text import strip_bom, null_to_empty

# Possessive quantifiers keep matching linear-time and non-recursive for fields of any length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"


def records(document: Column | str) -> Column:
    """Split a CSV document into raw records, dropping line terminators, empty lines and any byte order mark."""
    return regexp_extract_all(
        strip_bom(null_to_empty(document)),
        lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        0,
    )


def fields(record: Column | str) -> Column:
    """Parse a record into unquoted field values, or return null for a null record."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )


def record_of(values: Column | str) -> Column:
    """Serialize an array as a CSV record, quoting values only where needed."""
    return array_join(transform(values, _quote), ",", "")


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    ).otherwise(field)


def _quote(value: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(value, quote, lit('""')), quote)
    return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
