"""Extract pipe tables and diagrams from Markdown documents.

Each document is parsed within its own row, so no shuffle is needed.
"""

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    forall,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from lorelake.functions.arrays import after, last_index_of, string_array_literal
from lorelake.functions.text import SPACE, lines, sha256, squeeze, strip
from lorelake.operators.frames import with_columns_evaluated_once

_ESCAPED_CELL = r"(?s)\|((?:[^|\\]++|\\.?)*+)"
_ALIGNMENT_CELL = r"\A(?:: *)?-[- ]*:?\z"
_INLINE_SPACE = rf"[{SPACE}&&[^\n]]"


def parse_tables_by_keywords(
    documents_df: DataFrame, keywords: Mapping[str, str]
) -> DataFrame:
    """Parse the first table in each document whose header contains all ``keywords``.

    ``keywords`` maps each field name to a substring of its header cell. ``content`` is replaced with
    ``header_line``, ``rows`` (each with its line number, line hash and the named fields) and
    ``fault``: no_table, column_count_mismatch, no_data_rows, ambiguous_column or null. Cells may
    contain backslash-escaped pipes. A row with the wrong column count invalidates its document,
    since its values would be misaligned.
    """
    passthrough_cols = [name for name in documents_df.columns if name != "content"]
    header_pattern = (
        "(?s)"
        + r"\A(?=.*\|)"
        + "".join(f"(?=.*{re.escape(keyword)})" for keyword in keywords.values())
    )

    def is_header(line: Column) -> Column:
        return line.contains("|") & _strip_markup(line).rlike(header_pattern)

    parsed_df = with_columns_evaluated_once(documents_df, _lines=lines("content"))
    parsed_df = with_columns_evaluated_once(
        parsed_df, header_line=_first_true_position(transform("_lines", is_header))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _header=transform(
            _split_escaped_cells(try_element_at("_lines", "header_line")), _strip_markup
        ),
        _body=transform(after("_lines", col("header_line")), _parse_body_line),
    )
    # Encode each line's type as one letter. The table ends at the first prose line after a data row.
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _shape=regexp_extract(
            array_join(transform("_body", _classify_line), ""), "^[^d]*[^p]*", 0
        ),
        _places=struct(
            *(
                _matching_header_indexes(keyword).alias(field)
                for field, keyword in keywords.items()
            )
        ),
    )

    line_types = col("_shape")
    header_indexes = col("_places")
    error_code = (
        when(col("header_line").isNull(), "no_table")
        .when(line_types.rlike("^[^d]*d.*w"), "column_count_mismatch")
        .when(~line_types.contains("d"), "no_data_rows")
        .when(
            reduce(or_, (size(header_indexes[field]) > 1 for field in keywords)),
            "ambiguous_column",
        )
    )
    data_rows = transform(
        F.filter(
            F.slice("_body", 1, length(line_types)),
            lambda line: _classify_line(line) == "d",
        ),
        lambda line: struct(
            line["number"].alias("line_number"),
            sha256(line["text"]).alias("line_sha256"),
            *(
                get(line["cells"], array_min(header_indexes[field])).alias(field)
                for field in keywords
            ),
        ),
    )
    return with_columns_evaluated_once(
        parsed_df, fault=error_code, rows=data_rows
    ).select(*passthrough_cols, "fault", "header_line", "rows")


def parse_table_rows_by_headers(
    documents_df: DataFrame, field_headers: Mapping[str, str]
) -> DataFrame:
    """Return the rows of the first table in each document with an exact match for every given header.

    ``field_headers`` maps each field name to its header. ``content`` is replaced with ``line_number`` and the
    fields. Rows that have the wrong column count or are empty in all requested columns are skipped.
    """
    passthrough_cols = [name for name in documents_df.columns if name != "content"]

    def is_header(line: Column, index: Column) -> Column:
        delimiter_row = get("_lines", index + 1)
        missing_headers = array_except(
            string_array_literal(field_headers.values()), _split_plain_cells(line)
        )
        return (
            line.startswith("|")
            & delimiter_row.startswith("|")
            & delimiter_row.contains("---")
            & (size(missing_headers) == 0)
        )

    parsed_df = with_columns_evaluated_once(
        documents_df, _lines=transform(lines("content"), strip)
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, _top=_first_true_position(transform("_lines", is_header))
    )
    header_position = col("_top")
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _header=_split_plain_cells(try_element_at("_lines", header_position)),
        _body=after("_lines", header_position + 1),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _width=size("_header"),
        _places=struct(
            *(
                last_index_of("_header", header).alias(field)
                for field, header in field_headers.items()
            )
        ),
    )
    first_prose_position = _first_true_position(
        transform("_body", lambda line: ~line.startswith("|"))
    )
    table_rows = transform(
        F.slice("_body", 1, coalesce(first_prose_position - 1, size("_body"))),
        _split_plain_cells,
    )
    return (
        parsed_df.select(
            *passthrough_cols,
            header_position,
            "_width",
            "_places",
            posexplode(table_rows).alias("_index", "_cells"),
        )
        .filter(size("_cells") == col("_width"))
        .select(
            *passthrough_cols,
            (header_position + col("_index") + 2).alias("line_number"),
            *(
                get("_cells", col("_places")[field]).alias(field)
                for field in field_headers
            ),
        )
        .filter(concat(*field_headers) != "")
    )


def section(document: Column | str, title: str) -> Column:
    """Extract the text between the first heading matching ``title`` and the next of equal or higher level.

    ``document`` must have trimmed, LF-terminated lines. Matching is case-insensitive and allows numbered headings.
    """
    heading_pattern = rf"^(#{{1,6}}){_INLINE_SPACE}+(?:\d+(?:\.\d+)*\.?{_INLINE_SPACE}+)?{re.escape(title)}$"
    next_heading_pattern = rf"^(?!\1#)#{{1,6}}{_INLINE_SPACE}"
    return regexp_extract(
        document, rf"(?idms){heading_pattern}(.*?)(?={next_heading_pattern}|\z)", 2
    )


def extract_fenced_blocks(text: Column | str, language: str) -> Column:
    """Extract the contents of all fenced code blocks tagged with ``language``."""
    return regexp_extract_all(text, lit(rf"(?is)```{language}\s*\n(.*?)```"), 1)


def _first_true_position(flags: Column) -> Column:
    return nullif(array_position(flags, True), lit(0)).cast("int")


def _strip_markup(text: Column) -> Column:
    return squeeze(regexp_replace(text, "[*_`]", ""))


def _split_escaped_cells(line: Column) -> Column:
    inner_text = regexp_replace(strip(line), r"\A\||\|\z", "")
    return transform(
        regexp_extract_all(concat(lit("|"), inner_text), lit(_ESCAPED_CELL), 1), strip
    )


def _split_plain_cells(line: Column) -> Column:
    return transform(split(btrim(line, lit("|")), r"\|"), strip)


def _parse_body_line(line: Column, index: Column) -> Column:
    return struct(
        (col("header_line") + index + 1).alias("number"),
        line.alias("text"),
        when(line.rlike(rf"\A{SPACE}*+\|"), _split_escaped_cells(line)).alias("cells"),
    )


def _classify_line(line: Column) -> Column:
    """Classify a line as prose (p), alignment row (a), wrong column count (w), empty (e) or data (d)."""
    cells = line["cells"]
    return (
        when(cells.isNull(), "p")
        .when(forall(cells, lambda cell: cell.rlike(_ALIGNMENT_CELL)), "a")
        .when(size(cells) != size("_header"), "w")
        .when(array_max(cells) == "", "e")
        .otherwise("d")
    )


def _matching_header_indexes(keyword: str) -> Column:
    return array_compact(
        transform("_header", lambda cell, index: when(cell.contains(keyword), index))
    )
