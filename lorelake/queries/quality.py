"""Data quality queries. These only report findings; the underlying jobs can also fail on violations."""

from pyspark.sql import DataFrame, SparkSession

from lorelake.operators import limits, quality, registry, snapshots
from lorelake.operators.rule_lists import get_referenced_tables
from lorelake.plans import audits
from lorelake.queries import documents, medallion
from lorelake.sources.tables import Tables
from lorelake.storage.store import create_scratch_store


def verify_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart's acceptance checks and return the count and status of each."""
    tables = Tables(spark, data_dir)
    report_store = create_scratch_store(spark, "reports")
    return audits.verify_mart(
        report_store,
        tables.mart_technology,
        tables.mart_relation,
        tables.ask_log,
        strict=False,
    )


def mart_constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming values that violate the mart's required-value or maximum-length constraints."""
    tables = Tables(spark, data_dir)
    return limits.find_limit_violations(
        {
            "technology": medallion.silver_technology(spark, data_dir),
            "category": medallion.category_dimension(spark, data_dir),
            "relation": tables.mart_relation,
            "use_case": documents.company_usecase_scan(spark, data_dir),
            "request": tables.ask_log,
        }
    )


def relation_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations for each stored relation."""
    tables = Tables(spark, data_dir)
    return quality.relation_violations(tables.mart_relation, tables.mart_technology)


def key_uniqueness_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the expected key of each main table uniquely identifies its rows."""
    tables = Tables(spark, data_dir)
    return audits.audit_key_uniqueness(
        create_scratch_store(spark, "reports"),
        {name: getattr(tables, name) for name in audits.EXPECTED_KEYS},
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze column's data type, null count, blank count and maximum length."""
    tables = Tables(spark, data_dir)
    return quality.profile_columns(
        {
            name: tables.as_stored(name)
            for name in ("bronze_technology", "bronze_relation")
        }
    )


def registry_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations in each workspace's component and evidence registries."""
    files_df = Tables(spark, data_dir).workspace_files
    return audits.lint_registries(
        create_scratch_store(spark, "reports"), files_df, strict=False
    )


def check_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input tables against their rules and return each invalid value with its row count."""
    tables = {
        name: getattr(Tables(spark, data_dir), name)
        for name in get_referenced_tables(audits.INPUT_RULES)
    }
    return audits.check_rules(
        create_scratch_store(spark, "reports"), tables, audits.INPUT_RULES, strict=False
    )


def architecture_view_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected and missing components in architecture diagrams."""
    return registry.find_view_mismatches(Tables(spark, data_dir).workspace_files)


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and extra columns in snapshot files."""
    return snapshots.header_drift(Tables(spark, data_dir).workspace_files)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the request counts in each workspace's summary against its detail file."""
    return snapshots.reconcile_request_counts(Tables(spark, data_dir).workspace_files)


def source_hash_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frozen files that no longer match their pinned hash."""
    return quality.hash_drift(Tables(spark, data_dir).workspace_files)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hardcoded credentials by file and type without exposing their values."""
    return quality.secret_findings(Tables(spark, data_dir).workspace_files)
