"""Extract the five landing entities from Markdown knowledge tables, with line-level lineage.

Extraction only parses the structure. It does not normalise values or resolve ids, so every
record is emitted with the status ``unresolved``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lorelake.functions.flows import cell_items
from lorelake.functions.numbers import format_padded_id
from lorelake.functions.text import sha256
from lorelake.schemas import ENTITY_SCHEMAS
from lorelake.sources.markdown import parse_tables_by_keywords
from lorelake.sources.workspace import KNOWLEDGE_PATH, filter_files_by_path

# Header keywords that identify the table's columns: category, direct technologies, flow, indirect technologies.
HEADER_KEYWORDS = {
    "category_raw": "대분류",
    "direct_cell_raw": "직접 확인되는 기술",
    "flow_cell_raw": "흐름",
    "indirect_cell_raw": "간접기술",
}

_LINEAGE_COLUMNS = ("source_row_number", "source_line_number", "source_row_sha256")


def knowledge_tables(files: DataFrame) -> DataFrame:
    """Return one row per source document with its hash, parsed ``rows`` and any parse error in ``fault``."""
    documents = filter_files_by_path(files, KNOWLEDGE_PATH).select(
        "source_id", sha256("content").alias("source_sha256"), "content"
    )
    rows = transform(
        "rows",
        lambda row, index: struct(
            (index + 1).alias("source_row_number"),
            row["line_number"].alias("source_line_number"),
            row["line_sha256"].alias("source_row_sha256"),
            *(row[field].alias(field) for field in HEADER_KEYWORDS),
        ),
    )
    return parse_tables_by_keywords(documents, HEADER_KEYWORDS).withColumn(
        "rows", when(col("fault").isNull(), rows)
    )


def source_rows(tables: DataFrame) -> DataFrame:
    """Return the data rows of the successfully parsed documents."""
    return tables.select("source_id", inline("rows"))


def technology_claims(tables: DataFrame) -> DataFrame:
    """Return one claim per item in each row's technology cells, direct before indirect."""
    return _build_item_records(tables, _parse_claims(), "XT")


def flow_fragments(tables: DataFrame) -> DataFrame:
    """Return one fragment per item in each row's flow cell. A cell containing only tags becomes a single fragment."""
    return _build_item_records(tables, _parse_fragments(), "XR")


def build_file_manifest(tables: DataFrame) -> DataFrame:
    """Return each document's extraction status and metrics. Metrics are null unless the status is ``ok``."""
    metrics = {
        "header_line": col("header_line"),
        "data_rows": size("rows").cast("bigint"),
        "technology_rows": size(_parse_claims()).cast("bigint"),
        "relation_rows": size(_parse_fragments()).cast("bigint"),
    }
    return tables.withColumn("status", _extraction_status()).select(
        "source_id",
        "status",
        "source_sha256",
        *(
            when(col("status") == "ok", value).alias(name)
            for name, value in metrics.items()
        ),
    )


def build_landing_entities(tables: DataFrame) -> dict[str, DataFrame]:
    """Build each entity from the documents with status ``ok``, as string columns in its landing schema."""
    valid_tables = tables.filter(_extraction_status() == "ok")

    def build_row_records(prefix: str) -> DataFrame:
        return source_rows(valid_tables).withColumn(
            "extract_record_id", format_padded_id(prefix, col("source_row_number"), 5)
        )

    records = {
        "technology": technology_claims(valid_tables),
        "category": build_row_records("XC"),
        "relation": flow_fragments(valid_tables),
        "company_usecase": build_row_records("XU"),
        "architecture_mapping": build_row_records("XA"),
    }

    def build_landing_column(name: str) -> Column:
        return (
            lit("unresolved")
            if name.endswith("resolution_status")
            else col(name).cast("string")
        ).alias(name)

    return {
        entity: df.select(*map(build_landing_column, ENTITY_SCHEMAS[entity].names))
        for entity, df in records.items()
    }


def _extraction_status() -> Column:
    def has_technology(row: Column) -> Column:
        return (size(cell_items(row["direct_cell_raw"])) > 0) | (
            size(cell_items(row["indirect_cell_raw"])) > 0
        )

    return coalesce(
        "fault", when(exists("rows", has_technology), "ok"), lit("no_technology")
    )


def _parse_claims() -> Column:
    def parse_cell(row: Column, evidence_type: str) -> Column:
        return transform(
            cell_items(row[f"{evidence_type}_cell_raw"]),
            lambda item, index: struct(
                *(row[name].alias(name) for name in _LINEAGE_COLUMNS),
                lit(f"{evidence_type}_technology").alias("source_cell"),
                (index + 1).alias("item_number"),
                lit(evidence_type.upper()).alias("evidence_type"),
                row["category_raw"].alias("category_raw"),
                item.alias("technology_raw"),
            ),
        )

    return flatten(
        transform(
            "rows",
            lambda row: concat(parse_cell(row, "direct"), parse_cell(row, "indirect")),
        )
    )


def _parse_fragments() -> Column:
    def parse_row(row: Column) -> Column:
        cell = row["flow_cell_raw"]
        items = when(
            (cell != "") & (size(cell_items(cell)) == 0), array(cell)
        ).otherwise(cell_items(cell))
        return transform(
            items,
            lambda item, index: struct(
                *(row[name].alias(name) for name in _LINEAGE_COLUMNS),
                (index + 1).alias("item_number"),
                row["category_raw"].alias("category_raw"),
                item.alias("flow_fragment_raw"),
            ),
        )

    return flatten(transform("rows", parse_row))


def _build_item_records(tables: DataFrame, items: Column, prefix: str) -> DataFrame:
    numbered = tables.select("source_id", posexplode(items).alias("index", "item"))
    return numbered.select(
        "source_id",
        format_padded_id(prefix, col("index") + 1, 6).alias("extract_record_id"),
        "item.*",
    )
