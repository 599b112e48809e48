"""Queries for the BI report."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lorelake import schemas
from lorelake.operators import gold, layers, mart, snapshots
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.requests import deduplicate_requests
from lorelake.operators.sizing import get_shuffle_partitions
from lorelake.plans import (
    audits,
    conversations,
    mart_load,
    relation_load,
    reporting,
    requests,
)
from lorelake.plans.views import publish_to_catalog
from lorelake.queries.requests import daily_request_summary
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.sources.inline import inline_table
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import scratch_path
from lorelake.storage.store import create_scratch_store

# Query name -> (equivalent published view, measure expression to sum).
_VIEW_MEASURES = {
    "technology_overview": (
        "vw_technology_overview",
        "outgoing_relation_count + incoming_relation_count + company_count",
    ),
    "category_technology_counts": ("vw_category_summary", "technology_count"),
    "daily_request_summary": ("vw_daily_request_summary", "citation_request_count"),
    "grounded_requests_by_technology": (
        "vw_grounded_technology",
        "grounded_request_count",
    ),
    "request_detail": ("vw_request_detail", "feedback_score"),
}
_VIEW_TOTALS = schemas.schema(
    "phase", "view_name", ("row_count", schemas.LONG), ("measure_total", schemas.LONG)
)


def technology_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each technology's outgoing and incoming relations and the companies that use it."""
    tables = Tables(spark, data_dir)
    use_cases = parse_company_use_cases(tables.workspace_files)
    return mart.technology_overview(
        tables.mart_technology, tables.mart_relation, use_cases
    )


def category_technology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart technologies for each row of the category dimension."""
    tables = Tables(spark, data_dir)
    return mart.count_technologies_by_category(
        gold.build_category_dimension(tables.bronze_technology), tables.mart_technology
    )


def technology_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's drill-through rows: its relations and use cases with evidence and source."""
    tables = Tables(spark, data_dir)
    use_cases = parse_company_use_cases(tables.workspace_files)
    return mart.build_technology_detail(
        tables.mart_technology, tables.mart_relation, use_cases
    )


def merge_layer_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each technology's layers from the layer sheet with those inferred only from knowledge chunks."""
    tables = Tables(spark, data_dir)
    return layers.layer_mapping(
        tables.layer_sheet, tables.knowledge_chunks, tables.mart_technology
    )


def layer_sheet_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manually entered name on the layer sheet to a technology when the match is unambiguous."""
    tables = Tables(spark, data_dir)
    return layers.match_sheet_names(tables.layer_sheet, tables.mart_technology)


def technology_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology with its top-ranked architecture layer."""
    return layers.technology_explorer(
        Tables(spark, data_dir).mart_technology, merge_layer_mapping(spark, data_dir)
    )


def explorer_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up technology counts and layer coverage by category, layer and technology."""
    return layers.build_drilldown(technology_explorer(spark, data_dir))


def semantic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BI semantic model's measures as a single row."""
    latencies = deduplicate_requests(Tables(spark, data_dir).ask_log, "latency_ms")
    overview = technology_overview(spark, data_dir)
    daily_summary = daily_request_summary(spark, data_dir)
    return mart.semantic_measures(overview, daily_summary, latencies)


def chunk_evidence_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with chunk counts by evidence type and the number of companies mentioned."""
    chunks = Tables(spark, data_dir).knowledge_chunks
    return audits.check_chunk_evidence(
        create_scratch_store(spark, "reports"), chunks, strict=False
    )


def refresh_bi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report's helper tables and return the executive summary."""
    store = create_scratch_store(spark, "report")
    reporting.refresh_tables(store, reporting.ReportInputs.of(Tables(spark, data_dir)))
    return store.read("executive_summary")


def export_bi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report's four CSV outputs and read back their records as written."""
    inputs = reporting.ReportInputs.of(Tables(spark, data_dir))
    return reporting.read_snapshot_records(
        reporting.export_snapshot(scratch_path(spark, "snapshot"), inputs)
    )


def report_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a mart's relations, load and reconcile its requests, and return the exported report records."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "mart")
    technologies = tables.mart_technology
    aliases = tables.technology_alias
    mart_load.adopt_mart(store, tables)
    relation_load.repair_relations(
        store,
        tables.bronze_relation,
        technologies,
        aliases,
        scratch_path(spark, "repair"),
    )
    requests.record_requests(store, tables.ask_log, technologies)
    requests.reconcile_out_of_domain(
        store,
        tables.ask_log,
        tables.knowledge_chunks,
        build_guard_terms(technologies, aliases),
    )
    inputs = reporting.ReportInputs.of_mart(store, tables)
    return reporting.read_snapshot_records(
        reporting.export_snapshot(scratch_path(spark, "snapshot"), inputs)
    )


def publish_mart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart's views once, then query their totals from new sessions before and after loading requests."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "mart")
    schema = _create_temp_schema(spark)

    def collect_view_totals(phase: str) -> list[tuple]:
        queries = (
            f"SELECT '{phase}', '{name}', count(*), coalesce(sum({measure}), 0) FROM {schema}.{view}"
            for name, (view, measure) in _VIEW_MEASURES.items()
        )
        return spark.newSession().sql(" UNION ALL ".join(queries)).collect()

    mart_load.adopt_mart(store, tables)
    mart_load.complete_mart(store, tables)
    publish_to_catalog(store, schema)
    totals_before = collect_view_totals("before")
    requests.record_requests(store, tables.ask_log, tables.mart_technology)
    conversations.store_conversations(store, feedback_log=tables.feedback_log)
    return inline_table(
        spark, totals_before + collect_view_totals("after"), _VIEW_TOTALS
    )


def clustered_mart_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a mart, insert missing mined relations without shuffling the mart, and return its overview."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "mart")
    schema = _create_temp_schema(spark)
    mart_load.adopt_mart(store, tables)
    mart_load.complete_mart(store, tables)
    mart_load.cluster_mart(store, schema, get_shuffle_partitions(spark))
    inputs = (tables.bronze_relation, tables.mart_technology, tables.technology_alias)
    relation_load.repair_relations(store, *inputs, scratch_path(spark, "repair"))
    return spark.table(f"{schema}.vw_technology_overview")


def merge_bi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the request metrics in every executive summary and return the summaries unpivoted."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "summaries")
    reporting.merge_snapshots(
        store, tables.workspace_files, tables.ask_log, tables.mart_technology
    )
    return snapshots.unpivot_summaries(store.read("workspace_files"))


def _create_temp_schema(spark: SparkSession) -> str:
    schema = f"mart_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{scratch_path(spark, 'schema')}'")
    return schema
