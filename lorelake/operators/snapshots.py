"""Format, merge and reconcile the CSV snapshots that the BI report imports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, TimestampType

from lorelake.functions.arrays import last_index_of, string_array_literal
from lorelake.functions.csv_text import record_of
from lorelake.functions.numbers import parse_integer
from lorelake.functions.requests import is_successful
from lorelake.functions.times import format_utc
from lorelake.operators.frames import with_columns_evaluated_once
from lorelake.operators.requests import DETAIL_COLUMNS
from lorelake.sources.csv_documents import parse_csv_preview, parse_request_snapshots
from lorelake.sources.workspace import (
    EXECUTIVE_SUMMARY_PATH,
    REQUEST_DETAIL_PATH,
    filter_files_by_path,
)

# The headers of an executive summary, in the order in which the report expects them.
SUMMARY_HEADERS = (
    "TotalTechnologies",
    "Categories",
    "Companies",
    "DirectClaims",
    "IndirectClaims",
    "ArchitectureLayers",
    "AIRequests",
    "SuccessfulRequests",
    "CitationRequests",
    "AvgLatencyMs",
)


def header_of(column: str) -> str:
    """Convert a column name to its snapshot header: ``ai_requests`` becomes ``AIRequests``."""
    return "".join(
        "AI" if word == "ai" else word.capitalize() for word in column.split("_")
    )


def format_snapshot(df: DataFrame) -> DataFrame:
    """Format a DataFrame for the report: PascalCase headers, UTC timestamps, and all values as strings."""

    def format_field(field: StructField) -> Column:
        value = col(field.name)
        return (
            format_utc(value)
            if isinstance(field.dataType, TimestampType)
            else value.cast("string")
        )

    return df.select(
        *(format_field(field).alias(header_of(field.name)) for field in df.schema)
    )


def merge_summaries(
    files: DataFrame, overrides: Mapping[str, str], defaults: Mapping[str, str]
) -> DataFrame:
    """Return each workspace's executive summary with ``overrides`` applied to its ``content``.

    Other columns keep their position and value. Missing columns are appended, and missing
    values are filled from ``defaults``.
    """

    def lookup_value(values: Mapping[str, str], header: Column) -> Column:
        return try_element_at(
            map_from_arrays(
                string_array_literal(values), string_array_literal(values.values())
            ),
            header,
        )

    def merge_cell(header: Column, index: Column) -> Column:
        existing_value = when(index < size("header"), get("first_record", index))
        return coalesce(
            lookup_value(overrides, header),
            existing_value,
            lookup_value(defaults, header),
            lit(""),
        )

    summaries = parse_csv_preview(
        filter_files_by_path(files, EXECUTIVE_SUMMARY_PATH).select(
            "source_id", "file_path", "content"
        )
    )
    summaries = with_columns_evaluated_once(
        summaries,
        merged=concat(
            "header", array_except(string_array_literal(SUMMARY_HEADERS), "header")
        ),
    )
    content = concat(
        record_of("merged"),
        lit("\n"),
        record_of(transform("merged", merge_cell)),
        lit("\n"),
    )
    return summaries.select("source_id", "file_path", content.alias("content"))


def unpivot_summaries(files: DataFrame) -> DataFrame:
    """Unpivot each executive summary into one row per column."""
    summaries = parse_csv_preview(
        filter_files_by_path(files, EXECUTIVE_SUMMARY_PATH).select(
            "source_id", "content"
        )
    )
    return summaries.select(
        "source_id", "first_record", posexplode("header").alias("index", "column_name")
    ).select(
        "source_id",
        (col("index") + 1).alias("column_number"),
        "column_name",
        get("first_record", "index").alias("cell_text"),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Return each snapshot file's ``missing`` and ``extra`` columns relative to the expected headers."""
    expected = when(
        col("file_path") == EXECUTIVE_SUMMARY_PATH,
        string_array_literal(SUMMARY_HEADERS),
    ).otherwise(string_array_literal(map(header_of, DETAIL_COLUMNS)))
    drift_map = create_map(
        lit("missing"),
        array_except(expected, "header"),
        lit("extra"),
        array_except("header", expected),
    )
    return (
        parse_csv_preview(
            filter_files_by_path(files, EXECUTIVE_SUMMARY_PATH, REQUEST_DETAIL_PATH)
        )
        .select("source_id", "file_path", explode(drift_map).alias("drift", "names"))
        .select(
            "source_id", "file_path", explode("names").alias("column_name"), "drift"
        )
    )


def reconcile_request_counts(files: DataFrame) -> DataFrame:
    """Compare the request counts declared in each workspace's summary with those computed from its detail file."""
    count_exprs = {
        "AIRequests": count("*"),
        "SuccessfulRequests": count_if(is_successful()),
        "CitationRequests": count_if("citation_flag"),
    }
    detail_counts = (
        parse_request_snapshots(files)
        .groupBy("source_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    summaries = parse_csv_preview(
        filter_files_by_path(files, EXECUTIVE_SUMMARY_PATH).select(
            "source_id", "content"
        )
    )

    def build_measure(name: str) -> Column:
        cell = trim(get("first_record", last_index_of("header", name)))
        return struct(
            lit(name).alias("measure_name"),
            parse_integer(cell, "bigint", signed=False).alias("declared"),
            zeroifnull(name).alias("counted"),
        )

    return (
        filter_files_by_path(files, EXECUTIVE_SUMMARY_PATH, REQUEST_DETAIL_PATH)
        .select("source_id")
        .distinct()
        .join(summaries, "source_id", "left")
        .join(detail_counts, "source_id", "left")
        .select("source_id", inline(array(*map(build_measure, count_exprs))))
        .withColumn("agrees", col("declared").eqNullSafe(col("counted")))
    )
