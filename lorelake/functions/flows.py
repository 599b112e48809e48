"""Parse free-text data flows such as ``A → B/C → D``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, regexp_replace, split, transform, trim

from lorelake.functions.text import SPACE, null_to_empty, squeeze, strip

# Arrow variants that separate stages, and delimiters that separate names within a stage.
ARROWS = ("→", "->", "⇒", "➜", "⟶", "=>", "—>")
SEPARATORS = ("/", "+", ",", "·", "|", ">")

# Korean business terms that authors append to a name ("supplied to", "analysis", "based on", etc.).
BUSINESS_SUFFIX_PATTERN = (
    r"에\s*공급|저장.?통합|분석\s*구조|분석|운영|연동|통합|활용|기반|처리"
)

_BR_TAG_PATTERN = f"(?i)<br{SPACE}*/?>"


def _regex_alternation(*delimiters: str) -> str:
    return "|".join(map(re.escape, delimiters))


def cell_items(cell: Column | str) -> Column:
    """Split a table cell on ``<br>`` tags into trimmed, non-empty items."""
    return array_remove(transform(split(cell, _BR_TAG_PATTERN), strip), "")


def clean_flow(flow: Column | str) -> Column:
    """Normalize a flow to one line with single spaces. Null becomes an empty string."""
    return squeeze(regexp_replace(null_to_empty(flow), _BR_TAG_PATTERN, " "))


def flow_stages(cleaned: Column | str) -> Column:
    """Split a cleaned flow on arrows into non-empty stages."""
    return array_remove(split(cleaned, f" ?(?:{_regex_alternation(*ARROWS)}) ?"), "")


def tokenize_flow(cleaned: Column | str) -> Column:
    """Split a cleaned flow on arrows and separators into non-empty tokens."""
    return array_remove(
        split(cleaned, f" ?(?:{_regex_alternation(*ARROWS, *SEPARATORS)}) ?"), ""
    )


def plain_arrow_pieces(flow: Column | str) -> Column:
    """Split a flow on the two basic arrows, keeping empty segments so dangling arrows can be detected."""
    return split(flow, r"\s*(?:→|->)\s*")


def split_at_name_boundaries(flow: Column | str) -> Column:
    """Split a raw flow at every possible name boundary; see :func:`name_spelling`."""
    return split(flow, _regex_alternation(*ARROWS) + r"|[/·+,|\r\n]")


def name_spelling(piece: Column | str) -> Column:
    """Extract the name from a flow segment by collapsing whitespace and removing any business suffix."""
    return trim(regexp_replace(squeeze(piece), rf"(?:{BUSINESS_SUFFIX_PATTERN})\z", ""))
