"""Queries for the Bronze, Silver and Gold layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lorelake.operators import chunks, gold, silver
from lorelake.operators.frames import union_all
from lorelake.plans import build, build_merge, mart_load
from lorelake.schemas import INPUT_SCHEMAS
from lorelake.sources.bronze import get_latest_claims
from lorelake.sources.inline import empty_table
from lorelake.sources.lake import query_files
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import materialize, scratch_path
from lorelake.storage.store import create_scratch_store


def bronze_latest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed claims from each source's latest ingest."""
    return get_latest_claims(Tables(spark, data_dir).bronze_technology)


def silver_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, alias-resolved and deduplicated claims with stable technology IDs."""
    claims_df = materialize(_load_resolved_claims(spark, data_dir))
    return silver.with_technology_ids(
        claims_df, gold.build_technology_dimension(claims_df)
    )


def technology_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resolved technology name with its ID, a category and a source."""
    return gold.build_technology_dimension(_load_resolved_claims(spark, data_dir))


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per category and source, with a stable ID."""
    return gold.build_category_dimension(Tables(spark, data_dir).bronze_technology)


def single_arrow_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flow fragments, resolving those with exactly one arrow to source and target technologies."""
    tables = Tables(spark, data_dir)
    technology_df = technology_dimension(spark, data_dir)
    return silver.resolve_single_arrow_relations(
        tables.bronze_relation, tables.technology_alias, technology_df
    )


def rule_layer_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the technology dimension to architecture layers using the configured rules."""
    return silver.apply_layer_rules(
        technology_dimension(spark, data_dir), Tables(spark, data_dir).layer_rules
    )


def category_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count technologies and claims per category."""
    return gold.category_summary(_load_resolved_claims(spark, data_dir))


def technology_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one retrieval chunk per mart technology as JSON Lines, then read the chunks back."""
    tables = Tables(spark, data_dir)
    output_store = build.publish_chunks(
        tables.mart_technology, tables.layer_rules, scratch_path(spark, "chunks")
    )
    return output_store.read("knowledge_chunks")


def evidence_homogeneous_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retrieval chunks that each cover a single evidence type and source."""
    return chunks.build_evidence_chunks(silver_technology(spark, data_dir))


def conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date, source and evidence-type dimensions and return all their members."""
    tables = Tables(spark, data_dir)
    mart = create_scratch_store(spark, "dimensions")
    build.build_conformed_dimensions(
        mart, tables.ask_log, tables.mart_technology, tables.mart_relation
    )
    return union_all(
        mart.read(table).select(
            lit(table.removeprefix("dim_")).alias("dimension_name"), "*"
        )
        for table in mart.tables
    )


def build_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and return the row count of each output table."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "build")
    zones = build.Zones(data_dir, f"{root}/silver", f"{root}/gold", f"{root}/rag")
    return union_all(
        store.read(table).select(
            lit(f"{zone}/{table}").alias("table_name"), count("*").alias("row_count")
        )
        for zone, store in build.build(
            spark, zones, tables.technology_alias, tables.layer_rules
        ).items()
        for table in store.tables
    )


def docs_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from source documents to a mart and return its technology overview."""
    tables = Tables(spark, data_dir)
    empty_rules_df = empty_table(spark, INPUT_SCHEMAS["layer_rules"])
    root = scratch_path(spark, "lake")
    mart_load.documents_to_mart(
        tables.workspace_files,
        tables.technology_alias,
        empty_rules_df,
        root,
        date.today(),
    )
    return spark.table("vw_technology_partners").drop("incoming_relation_count")


def merge_build_into_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new build into a copy of the mart and return each technology's merge status."""
    tables = Tables(spark, data_dir)
    mart = create_scratch_store(spark, "mart")
    mart_load.adopt_mart(mart, tables)
    technology_df = gold.build_technology_dimension(
        _load_resolved_claims(spark, data_dir)
    )
    relation_df = silver.resolve_single_arrow_relations(
        tables.bronze_relation, tables.technology_alias, technology_df
    )
    build_merge.merge_build(mart, technology_df, gold.build_relation_fact(relation_df))
    return build_merge.get_merge_outcome(mart)


def lake_relation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relations by relation type and evidence type, querying the data files directly with SQL."""
    sql = "SELECT relation_type, evidence_type, count(*) AS relation_count FROM {relations} GROUP BY ALL"
    return query_files(
        spark, sql, relations=Tables(spark, data_dir).path("mart_relation")
    )


def _load_resolved_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return silver.resolve_claims(tables.bronze_technology, tables.technology_alias)
