"""Column expressions for trimming, splitting and hashing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    trim,
    unhex,
)

# Characters with the Unicode White_Space property, and a regex matching any one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return ~null_to_empty(text).rlike(f"[^{SPACE}]")


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def strip_bom(text: Column | str) -> Column:
    """Remove a leading byte order mark."""
    return regexp_replace(text, r"\A\uFEFF", "")


def lines(text: Column | str) -> Column:
    """Split a document into lines on LF, CRLF or CR."""
    return split(strip_bom(text), r"\r\n?|\n")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Returns an empty array for null."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)


def sha256(text: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of the UTF-8 encoded text."""
    return sha2(text, 256)


def fingerprint(text: Column | str) -> Column:
    """Hash text of any length to 16 bytes for use as a join or grouping key."""
    return unhex(substring(sha256(text), 1, 32))
