"""Parsers for workspace CSV files, with columns resolved from each file's own header."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    transform,
    trim,
)

from lorelake.functions.arrays import after, last_index_of, null_to_empty_array
from lorelake.functions.csv_text import fields, records
from lorelake.functions.numbers import parse_flag, parse_integer
from lorelake.functions.text import (
    strip_bom,
    null_to_empty,
    empty_to_null,
    strip,
    strip_to_null,
)
from lorelake.functions.times import parse_utc
from lorelake.operators.frames import with_columns_evaluated_once
from lorelake.sources.workspace import (
    REQUEST_DETAIL_PATH,
    USE_CASES_PATH,
    filter_files_by_path,
)

# Lowercase header aliases for each use-case field, in order of precedence.
USE_CASE_HEADERS = {
    "company_name": ("company_name", "company"),
    "industry": ("industry",),
    "technology_id": ("technology_id", "technologyid"),
    "use_case": ("use_case",),
    "business_effect": ("business_effect",),
    "evidence_type": ("evidence_type", "evidencetype"),
}

# Source header and data type for each field of a request-detail snapshot.
REQUEST_DETAIL_FIELDS = {
    "request_key": ("RequestKey", "bigint"),
    "request_timestamp": ("RequestTimestamp", "timestamp"),
    "status": ("Status", "string"),
    "latency_ms": ("LatencyMs", "bigint"),
    "retrieved_chunk_count": ("RetrievedChunkCount", "bigint"),
    "citation_flag": ("CitationFlag", "boolean"),
    "feedback_score": ("FeedbackScore", "bigint"),
    "model_name": ("ModelName", "string"),
}

_PARSERS = {
    "bigint": lambda text: parse_integer(text, "bigint"),
    "timestamp": parse_utc,
    "boolean": parse_flag,
}


def parse_csv_records(
    documents_df: DataFrame, headers: Iterable[str], loose_headers: bool = False
) -> DataFrame:
    """Explode ``content`` into one row per data record, with ``record_number`` and a column per header.

    Missing columns and cells are null. For duplicate headers, the last occurrence is used. With
    ``loose_headers``, a file's headers are trimmed and lowercased before matching.
    """
    headers = list(headers)
    passthrough_cols = [name for name in documents_df.columns if name != "content"]
    header = fields(get("_records", 0))
    if loose_headers:
        header = transform(header, lambda name: lower(strip(name)))

    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(documents_df, _records=records("content")),
        _header=header,
    )
    parsed_df = parsed_df.select(
        *passthrough_cols,
        array(*(last_index_of("_header", name) for name in headers)).alias("_places"),
        after("_records", lit(1)).alias("_data"),
    )
    exploded_df = parsed_df.select(
        *passthrough_cols,
        "_places",
        posexplode(transform("_data", fields)).alias("_index", "_cells"),
    )
    return exploded_df.select(
        *passthrough_cols,
        (col("_index") + 1).alias("record_number"),
        *(
            get("_cells", get("_places", index)).alias(name)
            for index, name in enumerate(headers)
        ),
    )


def parse_csv_preview(documents_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` and ``first_record`` arrays, which are empty when missing."""
    parsed_df = with_columns_evaluated_once(documents_df, _records=records("content"))
    return with_columns_evaluated_once(
        parsed_df,
        header=null_to_empty_array(fields(get("_records", 0))),
        first_record=null_to_empty_array(fields(get("_records", 1))),
    ).drop("content", "_records")


def find_empty_csv_files(documents_df: DataFrame) -> DataFrame:
    """Return the files that have neither a header nor data records."""
    return documents_df.filter(
        ~strip_bom(null_to_empty("content")).rlike(r"[^\r\n]")
    ).drop("content")


def parse_company_use_cases(files_df: DataFrame) -> DataFrame:
    """Parse use cases from all workspaces, trimming values and dropping records without a company name."""
    raw_df = parse_csv_records(
        filter_files_by_path(files_df, USE_CASES_PATH).select("source_id", "content"),
        (header for headers in USE_CASE_HEADERS.values() for header in headers),
        loose_headers=True,
    )
    field_exprs = (
        coalesce(*map(strip_to_null, headers)).alias(field)
        for field, headers in USE_CASE_HEADERS.items()
    )
    return raw_df.select("source_id", "record_number", *field_exprs).dropna(
        subset="company_name"
    )


def parse_request_snapshots(files_df: DataFrame) -> DataFrame:
    """Parse all request-detail snapshots into typed records.

    Unparseable cells become null and are counted in ``bad_cells``; the row is always kept.
    """
    raw_df = parse_csv_records(
        filter_files_by_path(files_df, REQUEST_DETAIL_PATH).select(
            "source_id", "content"
        ),
        (header for header, _ in REQUEST_DETAIL_FIELDS.values()),
    )
    field_exprs, bad_cell_count = [], lit(0)
    for field, (header, data_type) in REQUEST_DETAIL_FIELDS.items():
        if data_type == "string":
            field_exprs.append(empty_to_null(header).alias(field))
            continue
        text = trim(null_to_empty(header))
        parsed_value = _PARSERS[data_type](text)
        field_exprs.append(parsed_value.alias(field))
        bad_cell_count += ((text != "") & parsed_value.isNull()).cast("int")
    return raw_df.select(
        "source_id", "record_number", *field_exprs, bad_cell_count.alias("bad_cells")
    )
