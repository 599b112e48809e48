"""Build retrieval chunks from Gold tables, validate them for indexing and summarize their metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from lorelake.functions.arrays import (
    null_to_empty_array,
    singleton_array,
    string_array_literal,
)
from lorelake.functions.text import is_blank, empty_to_null, strip, strip_to_null
from lorelake.functions.vectors import DIMENSIONS, is_usable
from lorelake.operators.frames import combine_summaries
from lorelake.operators.gold import DIRECT, INDIRECT
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_stable_id
from lorelake.schemas import CHUNK_ARRAY_COLUMNS

FACET_FIELDS = ("source_id", "evidence_type", *CHUNK_ARRAY_COLUMNS)


def build_technology_chunks(
    technologies: DataFrame, layer_rules: DataFrame
) -> DataFrame:
    """Build one chunk per technology, with labelled content and the lowest layer among its matching rules."""
    layers = layer_rules.groupBy(col("canonical_name").alias("technology_name")).agg(
        F.min(struct("layer_code", "layer_name"))["layer_name"].alias("layer_name")
    )
    attributes = technologies.select(
        "technology_id", "technology_name", "category_name", "source_id"
    )
    chunks = with_stable_id(attributes, ["technology_id"], "chunk_id", "CH")
    return lookup_join(chunks, layers, "technology_name").select(
        "chunk_id",
        _format_labelled_content(
            Technology="technology_name",
            Category="category_name",
            Architecture="layer_name",
        ),
        singleton_array("technology_name").alias("technology"),
        singleton_array("technology_id").alias("technology_ids"),
        singleton_array("category_name").alias("category"),
        singleton_array("layer_name").alias("architecture_layer"),
        lit(DIRECT).alias("evidence_type"),
        string_array_literal().alias("company"),
        "source_id",
    )


def build_evidence_chunks(silver_technology: DataFrame) -> DataFrame:
    """Build one chunk per technology, evidence type and source, so each citation has unambiguous provenance."""
    key_columns = ["technology_id", "evidence_type", "source_id"]
    evidence_groups = (
        silver_technology.filter(col("evidence_type").isin(DIRECT, INDIRECT))
        .groupBy(*key_columns, "technology_name")
        .agg(
            sort_array(collect_set(empty_to_null("category_raw"))).alias("category"),
            count("*").alias("claim_count"),
        )
    )
    categories = empty_to_null(array_join("category", "; "))
    return with_stable_id(evidence_groups, key_columns, "chunk_id", "CH").select(
        "chunk_id",
        *key_columns,
        "category",
        "claim_count",
        _format_labelled_content(
            Technology="technology_name", Category=categories, Evidence="evidence_type"
        ),
    )


def build_search_documents(
    chunks: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Convert chunks to search index documents with a ``status`` of indexed, no_content or bad_vector."""
    status = (
        when(is_blank("content"), "no_content")
        .when(~is_usable("content_vector", dimensions), "bad_vector")
        .otherwise("indexed")
    )
    return chunks.withColumn("status", status).select(
        "chunk_id",
        "status",
        "content",
        "source_id",
        "evidence_type",
        *(null_to_empty_array(name).alias(name) for name in CHUNK_ARRAY_COLUMNS),
        when(col("status") == "indexed", col("content_vector")).alias("content_vector"),
    )


def get_field_values(field: str) -> Column:
    """Return a chunk metadata field as an array, wrapping scalar values in a single-element array."""
    return null_to_empty_array(field) if field in CHUNK_ARRAY_COLUMNS else array(field)


def count_facets(chunks: DataFrame) -> DataFrame:
    """Count chunks by facet field and value."""
    fields = [
        struct(lit(name).alias("facet_field"), get_field_values(name).alias("values"))
        for name in FACET_FIELDS
    ]
    return (
        chunks.select(inline(array(*fields)))
        .select("facet_field", explode(array_distinct("values")).alias("facet_value"))
        .filter(col("facet_value") != "")
        .groupBy("facet_field", "facet_value")
        .agg(count("*").alias("chunk_count"))
    )


def summarize_evidence(chunks: DataFrame) -> DataFrame:
    """Return a single row with chunk counts by evidence type and the number of distinct companies."""
    evidence_type = upper(strip("evidence_type"))
    direct_count = count_if(evidence_type == DIRECT)
    indirect_count = count_if(evidence_type == INDIRECT)
    return combine_summaries(
        chunks.agg(
            count("*").alias("chunk_count"),
            direct_count.alias("direct_chunks"),
            indirect_count.alias("indirect_chunks"),
            (count("*") - direct_count - indirect_count).alias("other_chunks"),
        ),
        chunks.select(explode("company")).agg(
            count_distinct(strip_to_null("col")).alias("company_count")
        ),
    )


def _format_labelled_content(**values: Column | str) -> Column:
    parts = (
        concat(lit(f"{label}: "), coalesce(value, lit("Unresolved")))
        for label, value in values.items()
    )
    return concat_ws(" | ", *parts).alias("content")
