"""Queries on the question-answering service's request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from lorelake.operators import operations, requests
from lorelake.operators.conversations import filter_accepted_feedback, get_latest_scores
from lorelake.operators.frames import combine_summaries
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.mart import summarize_catalogue
from lorelake.operators.requests import MEASURES, deduplicate_requests
from lorelake.plans import requests as jobs
from lorelake.sources.tables import Tables
from lorelake.storage.store import TableStore, create_scratch_store


def record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log into a new mart and return each fact row with its technology keys from the bridge table."""
    return jobs.read_facts_with_technology_keys(
        _build_request_mart(Tables(spark, data_dir))
    ).select(
        "request_id",
        "request_key",
        "request_timestamp",
        *MEASURES,
        "error_type",
        "model_name",
        "technology_keys"
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that fail validation, with the rejection reason and any unknown technology IDs."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(spark, "quarantine")
    jobs.quarantine_requests(store, tables.ask_log, tables.mart_technology)
    return store.read(jobs.REJECTED).drop("request_date")


def reconcile_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log, clear grounding for out-of-domain requests, and return each request's reconciled state."""
    tables = Tables(spark, data_dir)
    mart = _build_request_mart(tables)
    guard_terms = build_guard_terms(tables.mart_technology, tables.technology_alias)
    jobs.reconcile_out_of_domain(
        mart, tables.ask_log, tables.knowledge_chunks, guard_terms
    )
    return (
        mart.read(jobs.FACTS)
        .join(mart.read(jobs.VERDICTS).drop("request_id"), "request_key")
        .join(
            mart.read(jobs.BRIDGE).groupBy("request_key").count(), "request_key", "left"
        )
        .select(
            "request_id",
            "in_domain",
            "citation_flag",
            "retrieved_chunk_count",
            zeroifnull("count").alias("bridge_rows"),
        )
    )


def request_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests numbered in arrival order, each with its latest valid feedback score."""
    tables = Tables(spark, data_dir)
    return requests.request_detail(tables.ask_log, _latest_feedback_scores(tables))


def daily_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request, success and citation counts, along with fixed-precision averages."""
    tables = Tables(spark, data_dir)
    return operations.daily_summary(
        deduplicate_requests(tables.ask_log, "request_date", *MEASURES),
        _latest_feedback_scores(tables),
    )


def daily_interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate answered questions by day: total and grounded counts, mean latency and mean feedback score."""
    tables = Tables(spark, data_dir)
    return operations.interaction_summary(
        requests.build_interaction_facts(
            tables.ask_log, _latest_feedback_scores(tables)
        )
    )


def operations_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success, error, citation and positive feedback rates and mean latency, per hour and overall."""
    tables = Tables(spark, data_dir)
    return operations.compute_hourly_trend(
        deduplicate_requests(tables.ask_log, "request_timestamp", *MEASURES),
        _latest_feedback_scores(tables),
    )


def error_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by day and type, with each type's share of that day's requests."""
    ask_log = Tables(spark, data_dir).ask_log
    return operations.compute_error_breakdown(
        deduplicate_requests(ask_log, "request_date", "status", "error_type")
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per day and model."""
    ask_log = Tables(spark, data_dir).ask_log
    return operations.compute_latency_percentiles(
        deduplicate_requests(ask_log, "request_date", "model_name", "latency_ms")
    )


def grounded_requests_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests whose retrieved context references each technology."""
    tables = Tables(spark, data_dir)
    counts = operations.grounding_counts(
        requests.extract_grounding_pairs(tables.ask_log)
    )
    return operations.resolve_grounded_technologies(counts, tables.mart_technology)


def technology_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session and user counts for each technology in the retrieved context."""
    tables = Tables(spark, data_dir)
    return operations.estimate_technology_audience(
        tables.ask_log, tables.mart_technology
    )


def grounding_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose logged technology IDs differ from those currently on their cited chunks."""
    tables = Tables(spark, data_dir)
    return requests.detect_grounding_drift(tables.ask_log, tables.knowledge_chunks)


def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the knowledge base size, request count and latest request."""
    tables = Tables(spark, data_dir)
    catalogue_counts = summarize_catalogue(tables.mart_technology).toDF(
        "technology_count", "category_count"
    )
    return combine_summaries(
        catalogue_counts, operations.summarize_latest_request(tables.ask_log)
    )


def _latest_feedback_scores(tables: Tables) -> DataFrame:
    return get_latest_scores(filter_accepted_feedback(tables.feedback_log))


def _build_request_mart(tables: Tables) -> TableStore:
    mart = create_scratch_store(tables.spark, "mart")
    jobs.record_requests(mart, tables.ask_log, tables.mart_technology)
    return mart
