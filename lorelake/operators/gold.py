"""Gold layer: dimensions with stable ids, fact tables and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    sequence,
    trim,
    upper,
)

from lorelake.functions.text import empty_to_null
from lorelake.functions.times import utc_date
from lorelake.operators.ordinals import with_position, with_stable_id
from lorelake.operators.silver import source_or_default
from lorelake.schemas import EDGE_KEY, schema
from lorelake.session import run_concurrently
from lorelake.sources.inline import inline_table

# Architecture layers, ordered by layer code (01 to 11).
LAYERS = (
    "Source",
    "Integration",
    "Storage",
    "Processing",
    "Analytics",
    "Semantic",
    "BI",
    "AI",
    "Application",
    "Operations",
    "Education",
)
FLOWS_TO = "flows_to"
DIRECT = "DIRECT"
INDIRECT = "INDIRECT"


def build_technology_dimension(claims: DataFrame) -> DataFrame:
    """Return one row per resolved name with its minimum source id and category, preferring non-empty categories."""
    technologies = claims.groupBy("technology_name").agg(
        coalesce(F.min(empty_to_null("category_raw")), F.min("category_raw")).alias(
            "category_name"
        ),
        F.min("source_id").alias("source_id"),
    )
    return with_stable_id(technologies, ["technology_name"], "technology_id", "T")


def build_category_dimension(raw_rows: DataFrame) -> DataFrame:
    """Return one row per category and source, from any Bronze entity that has ``category_raw``."""
    categories = raw_rows.select(
        trim("category_raw").alias("category_name"), source_or_default()
    )
    distinct_categories = categories.filter(col("category_name") != "").distinct()
    return with_stable_id(
        distinct_categories, ["category_name", "source_id"], "category_id", "CAT"
    )


def build_architecture_dimension(spark: SparkSession) -> DataFrame:
    """Build the static dimension of architecture layers."""
    layer_rows = [
        (f"{number:02d}", layer) for number, layer in enumerate(LAYERS, start=1)
    ]
    return inline_table(spark, layer_rows, schema("layer_code", "layer_name"))


def as_flow_facts(edges: DataFrame) -> DataFrame:
    """Label edges as ``flows_to`` relations with direct evidence, since each comes from an arrow in a source."""
    return edges.withColumns(
        {"relation_type": lit(FLOWS_TO), "evidence_type": lit(DIRECT)}
    )


def build_relation_fact(silver_relations: DataFrame) -> DataFrame:
    """Return the distinct edges from the resolved Silver relations."""
    return (
        as_flow_facts(silver_relations.filter(col("resolution_status") == "resolved"))
        .select(*EDGE_KEY)
        .distinct()
    )


def category_summary(claims: DataFrame) -> DataFrame:
    """Count the claims and distinct technologies per category."""
    return claims.groupBy("category_raw").agg(
        count_distinct("technology_name").alias("technology_count"),
        count("*").alias("claim_count"),
    )


def derive_conformed_dimensions(
    ask_log: DataFrame, technologies: DataFrame, relations: DataFrame
) -> dict[str, DataFrame]:
    """Build the date, source and evidence-type dimensions, each with ``member_text`` and ``member_key`` columns."""

    def assign_surrogate_keys(values: DataFrame) -> DataFrame:
        members = values.toDF("member_text").filter(col("member_text") != "").distinct()
        return with_position(members, ["member_text"], "member_key").select(
            "member_text", "member_key"
        )

    date_range = ask_log.agg(
        sequence(
            utc_date(F.min("requested_at")), utc_date(F.max("requested_at"))
        ).alias("days")
    )
    dates = date_range.select(posexplode("days")).select(
        col("col").cast("string").alias("member_text"),
        (col("pos") + 1).cast("bigint").alias("member_key"),
    )
    sources, evidence_types = run_concurrently(
        ask_log.sparkSession,
        lambda: assign_surrogate_keys(
            technologies.select(trim("source_id")).union(
                relations.select(trim("source_id"))
            )
        ),
        lambda: assign_surrogate_keys(relations.select(upper(trim("evidence_type")))),
    )
    return {"date": dates, "source": sources, "evidence_type": evidence_types}
