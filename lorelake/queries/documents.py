"""Queries over raw workspace files."""

from pyspark.sql import DataFrame, SparkSession

from lorelake.operators import (
    companies,
    conformance,
    extraction,
    gold,
    registry,
    silver,
)
from lorelake.operators.joins import lookup_join
from lorelake.plans import companies as company_jobs
from lorelake.plans import landing
from lorelake.sources import csv_documents, json_documents
from lorelake.sources.tables import Tables
from lorelake.storage.scratch import materialize, scratch_path
from lorelake.storage.store import TableStore, create_scratch_store


def markdown_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the knowledge table rows of each source document, with line numbers and line hashes."""
    return extraction.source_rows(
        extraction.knowledge_tables(Tables(spark, data_dir).workspace_files)
    )


def extract_technology_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and number the direct and indirect technology claims in the knowledge tables."""
    return extraction.technology_claims(
        extraction.knowledge_tables(Tables(spark, data_dir).workspace_files)
    )


def extract_flow_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and number the flow fragments in the knowledge tables."""
    return extraction.flow_fragments(
        extraction.knowledge_tables(Tables(spark, data_dir).workspace_files)
    )


def extract_landing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five entities to the landing zone and return the manifest entry for each source document."""
    root = scratch_path(spark, "extract")
    files_df = Tables(spark, data_dir).workspace_files
    return landing.extract_to_landing(
        files_df, f"{root}/landing", f"{root}/manifest"
    ).read("sources")


def unresolved_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate company rows in full for curation, since they have no dedicated company field."""
    knowledge_tables = extraction.knowledge_tables(
        Tables(spark, data_dir).workspace_files
    )
    return silver.select_unresolved_companies(
        extraction.build_landing_entities(knowledge_tables)["company_usecase"]
    )


def registry_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed rows of all component and evidence registries."""
    return registry.parse_registry_rows(Tables(spark, data_dir).workspace_files)


def company_usecase_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import company use cases from all workspaces into one table, normalizing header variants."""
    files_df = Tables(spark, data_dir).workspace_files
    return landing.import_use_cases(files_df, scratch_path(spark, "use-cases")).read(
        "use_cases"
    )


def chunk_jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON Lines chunk files, normalizing field names and flagging malformed lines."""
    return json_documents.parse_chunk_lines(Tables(spark, data_dir).workspace_files)


def snapshot_typed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all request-detail snapshots into typed records, each with a count of unparseable cells."""
    return csv_documents.parse_request_snapshots(
        Tables(spark, data_dir).workspace_files
    )


def resolve_company_use_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which companies use which technologies from workspace and case study source cells."""
    store = _build_company_store(Tables(spark, data_dir))
    use_cases_df = store.read(company_jobs.USES)
    companies_df = store.read(company_jobs.COMPANIES).drop("industry")
    return lookup_join(use_cases_df, companies_df, "company_id").select(
        *companies_df.columns, *use_cases_df.columns[1:]
    )


def load_company_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resolved companies into a mart and count the stored facts per company and technology."""
    tables = Tables(spark, data_dir)
    mart = create_scratch_store(spark, "mart")
    mart.adopt("dim_technology", tables.path("mart_technology"))
    company_jobs.load_companies(mart, _build_company_store(tables))
    return company_jobs.summarize_company_usage(mart)


def conform_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chunks as JSON Lines with validated IDs and names, then read them back."""
    tables = Tables(spark, data_dir)
    output_store = TableStore(spark, scratch_path(spark, "conformed"), "jsonl")
    category_df = gold.build_category_dimension(tables.bronze_technology)
    company_df = companies.build_company_dimension(
        materialize(csv_documents.parse_company_use_cases(tables.all_files()))
    )
    conformed_df = conformance.conform_chunks(
        tables.knowledge_chunks, tables.mart_technology, category_df, company_df
    )
    output_store.commit({"knowledge_chunks": conformed_df})
    return output_store.read("knowledge_chunks")


def _build_company_store(tables: Tables) -> TableStore:
    store = create_scratch_store(tables.spark, "companies")
    company_jobs.resolve_companies(
        store, tables.all_files(), tables.mart_technology, tables.technology_alias
    )
    return store
