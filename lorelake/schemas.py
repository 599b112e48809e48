"""Schema definitions for the input tables, landing entities and mart tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())


def schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema of nullable columns, defaulting to ``StringType`` when no type is given."""
    return StructType(
        [
            StructField(c, TEXT) if isinstance(c, str) else StructField(*c)
            for c in columns
        ]
    )


LINEAGE_COLUMNS = (
    "extract_record_id",
    "source_id",
    "source_row_number",
    "source_line_number",
    "source_row_sha256",
)

# The landing and Bronze layers store all source values as unmodified strings.
ENTITY_SCHEMAS = {
    "technology": schema(
        *LINEAGE_COLUMNS,
        "source_cell",
        "item_number",
        "evidence_type",
        "category_raw",
        "technology_raw",
        "resolution_status",
    ),
    "category": schema(*LINEAGE_COLUMNS, "category_raw", "resolution_status"),
    "relation": schema(
        *LINEAGE_COLUMNS,
        "item_number",
        "category_raw",
        "flow_fragment_raw",
        "relation_resolution_status",
        "evidence_type_resolution_status",
    ),
    "company_usecase": schema(
        *LINEAGE_COLUMNS,
        "category_raw",
        "direct_cell_raw",
        "flow_cell_raw",
        "indirect_cell_raw",
        "company_resolution_status",
        "usecase_resolution_status",
    ),
    "architecture_mapping": schema(
        *LINEAGE_COLUMNS,
        "category_raw",
        "flow_cell_raw",
        "architecture_layer_resolution_status",
    ),
}

EDGE_KEY = (
    "source_technology_id",
    "target_technology_id",
    "relation_type",
    "evidence_type",
    "source_id",
)
CHUNK_ARRAY_COLUMNS = (
    "technology",
    "technology_ids",
    "category",
    "architecture_layer",
    "company",
)
HIT_SCHEMA = schema(
    "chunk_id", ("technology_ids", TEXT_ARRAY), "source_id", "evidence_type"
)

INPUT_SCHEMAS = {
    "workspace_files": schema(
        ("file_id", LONG),
        "source_id",
        "file_path",
        "content",
        "locked_sha256",
        ("modified_at", TIMESTAMP),
    ),
    "case_study_files": schema(
        ("file_id", LONG),
        "source_id",
        "file_path",
        "content",
        ("modified_at", TIMESTAMP),
    ),
    "bronze_technology": schema(
        *ENTITY_SCHEMAS["technology"].names, ("ingest_date", DATE)
    ),
    "bronze_relation": schema(*ENTITY_SCHEMAS["relation"].names, ("ingest_date", DATE)),
    "technology_alias": schema("alias_text", "canonical_name", ("hints", TEXT_ARRAY)),
    "layer_rules": schema("canonical_name", "layer_code", "layer_name"),
    "layer_sheet": schema(
        ("sheet_row", LONG),
        "technology_id",
        "technology_name",
        "architecture_layer",
        "layer_order",
        "evidence_type",
    ),
    "mart_technology": schema(
        ("technology_key", LONG),
        "technology_id",
        "technology_name",
        "category_name",
        "source_id",
        ("loaded_at", TIMESTAMP),
    ),
    "mart_relation": schema(
        ("relation_key", LONG), *EDGE_KEY, ("loaded_at", TIMESTAMP)
    ),
    "knowledge_chunks": schema(
        "chunk_id",
        "content",
        ("technology", TEXT_ARRAY),
        ("technology_ids", TEXT_ARRAY),
        ("category", TEXT_ARRAY),
        ("architecture_layer", TEXT_ARRAY),
        "evidence_type",
        ("company", TEXT_ARRAY),
        "source_id",
        ("content_vector", VECTOR),
    ),
    "probe_questions": schema(
        ("question_id", LONG),
        "question",
        ("domain_label", BOOLEAN),
        "filter_field",
        "filter_value",
        ("question_vector", VECTOR),
    ),
    "ask_log": schema(
        "request_id",
        ("requested_at", TIMESTAMP),
        ("logged_at", TIMESTAMP),
        "session_id",
        "user_id",
        "channel",
        "question",
        "status",
        "error_type",
        ("latency_ms", INT),
        "model_name",
        "answer",
        ("hits", ArrayType(HIT_SCHEMA)),
    ),
    "feedback_log": schema(
        "feedback_id",
        "session_id",
        "interaction_id",
        ("score", INT),
        "comment_text",
        "user_id",
        ("created_at", TIMESTAMP),
        ("logged_at", TIMESTAMP),
    ),
}

# Schemas for mart tables that may be created empty.
MART = {
    "dim_company": schema("company_id", "company_name", "industry"),
    "fact_company_technology": schema(
        "company_id",
        "technology_id",
        "use_case",
        "business_effect",
        "evidence_type",
        "source_id",
    ),
    "fact_ai_interaction": schema(
        "interaction_id",
        ("occurred_at", TIMESTAMP),
        ("question_length", INT),
        ("retrieved_chunk_count", INT),
        ("answer_grounded", BOOLEAN),
        ("response_latency_ms", INT),
        ("feedback_score", INT),
        "source_id",
    ),
    "fact_ai_request": schema(
        ("request_key", LONG),
        "request_id",
        ("request_date", DATE),
        ("request_timestamp", TIMESTAMP),
        "status",
        ("latency_ms", INT),
        ("retrieved_chunk_count", INT),
        ("citation_flag", BOOLEAN),
        "error_type",
        "model_name",
    ),
    "bridge_ai_request_technology": schema(
        ("request_key", LONG), ("technology_key", LONG), ("request_date", DATE)
    ),
    "feedback": schema(
        "feedback_id",
        "outcome",
        "session_id",
        "interaction_id",
        ("score", INT),
        "comment_text",
        "user_id",
        ("created_at", TIMESTAMP),
        ("created_date", DATE),
    ),
}

# Partition column for each date-partitioned mart table.
MART_DATE_COLUMNS = {
    "fact_ai_request": "request_date",
    "bridge_ai_request_technology": "request_date",
    "feedback": "created_date",
}

COMPANY_TECHNOLOGY_SCHEMA = schema(
    "company_id",
    "company_name",
    "industry",
    "technology_id",
    "use_case",
    "business_effect",
    "evidence_type",
    "source_id",
)
