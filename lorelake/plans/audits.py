"""Data quality audits. Each writes its full report first and then, if ``strict``, raises on any failures."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lorelake.operators import quality, registry
from lorelake.operators.chunks import summarize_evidence
from lorelake.operators.frames import union_all
from lorelake.operators.rule_lists import rule_violations
from lorelake.operators.rules import repeated_keys, require_no_violations
from lorelake.operators.snapshots import header_drift, reconcile_request_counts
from lorelake.schemas import EDGE_KEY
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize
from lorelake.storage.store import TableStore

# The expected unique key of each main table.
EXPECTED_KEYS = {
    "mart_technology": ("technology_id",),
    "mart_relation": EDGE_KEY,
    "bronze_technology": ("source_id", "extract_record_id"),
    "bronze_relation": ("source_id", "extract_record_id"),
    "ask_log": ("request_id",),
}

_SHEET_RULE_BASE = {"table": "layer_sheet", "subject": "technology_id"}

# Validation rules for the input tables.
INPUT_RULES = [
    {
        "name": "one_layer_rule",
        "kind": "unique",
        "table": "layer_rules",
        "subject": "canonical_name",
    },
    {
        "name": "sheet_id_shape",
        "kind": "shape",
        **_SHEET_RULE_BASE,
        "pattern": "T[0-9]{4,}",
    },
    {
        "name": "sheet_id_known",
        "kind": "references",
        **_SHEET_RULE_BASE,
        "other_table": "mart_technology",
    },
    {
        "name": "sheet_evidence",
        "kind": "allowed",
        "table": "layer_sheet",
        "subject": "evidence_type",
    }
    | {"values": ["DIRECT", "INDIRECT"]},
    {
        "name": "technology_in_sheet",
        "kind": "references",
        "table": "mart_technology",
        "subject": "technology_id",
    }
    | {"other_table": "layer_sheet"},
    {
        "name": "alias_not_name",
        "kind": "forbidden",
        "table": "technology_alias",
        "subject": "alias_text",
    }
    | {"other_table": "mart_technology", "other_subject": "technology_name"},
    {
        "name": "both_evidence_types",
        "kind": "required_set",
        "table": "bronze_technology",
    }
    | {
        "subject": "source_row_sha256",
        "column": "evidence_type",
        "values": ["DIRECT", "INDIRECT"],
    },
    {
        "name": "error_has_type",
        "kind": "condition",
        "table": "ask_log",
        "subject": "request_id",
    }
    | {"where": "status = 'error'", "holds": "error_type IS NOT NULL"},
]


def verify_mart(
    reports: TableStore,
    technologies: DataFrame,
    relations: DataFrame,
    ask_log: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Run the mart's acceptance checks."""
    checks = quality.run_acceptance_checks(technologies, relations, ask_log)
    return _write_report(reports, "mart_checks", checks, strict, failing=~col("passed"))


def gate_relations(
    reports: TableStore,
    relations: DataFrame,
    technologies: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Report stored relations that violate a rule."""
    return _write_report(
        reports,
        "relation_violations",
        quality.relation_violations(relations, technologies),
        strict,
    )


def check_rules(
    reports: TableStore,
    tables: Mapping[str, DataFrame],
    rule_list: Iterable[Mapping],
    strict: bool = True,
) -> DataFrame:
    """Report subjects that violate any of the given rules; see :class:`~lorelake.operators.rule_lists.Rule`."""
    return _write_report(
        reports, "rule_violations", rule_violations(tables, rule_list), strict
    )


def lint_registries(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Report rule violations in all component and evidence registries."""
    components, evidence = run_concurrently(
        reports.spark,
        lambda: materialize(registry.component_rows(files)),
        lambda: materialize(registry.parse_evidence_rows(files)),
    )
    violations = rule_violations(
        registry.build_registry_tables(components, evidence, files),
        registry.REGISTRY_RULES,
    )
    return _write_report(
        reports, "registry_violations", violations.drop("row_count"), strict
    )


def lint_diagrams(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Report mismatches between architecture diagrams and component registries."""
    return _write_report(
        reports, "diagram_findings", registry.find_view_mismatches(files), strict
    )


def scan_secrets(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Report files that contain a hardcoded credential."""
    return _write_report(
        reports, "secret_findings", quality.secret_findings(files), strict
    )


def check_locks(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Report locked files that have changed."""
    return _write_report(reports, "hash_drift", quality.hash_drift(files), strict)


def check_snapshot_headers(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Report header drift in snapshot files. Only a missing column is a failure."""
    return _write_report(
        reports,
        "header_drift",
        header_drift(files),
        strict,
        failing=col("drift") == "missing",
    )


def check_snapshot_counts(
    reports: TableStore, files: DataFrame, strict: bool = True
) -> DataFrame:
    """Reconcile the declared and actual request counts of each workspace's snapshot."""
    return _write_report(
        reports,
        "snapshot_counts",
        reconcile_request_counts(files),
        strict,
        failing=~col("agrees"),
    )


def check_chunk_evidence(
    reports: TableStore, chunks: DataFrame, strict: bool = True
) -> DataFrame:
    """Report chunk counts by evidence type. The check fails if no chunk has direct or indirect evidence."""
    no_evidence = col("other_chunks") == col("chunk_count")
    return _write_report(
        reports,
        "chunk_evidence",
        summarize_evidence(chunks),
        strict,
        failing=no_evidence,
    )


def audit_key_uniqueness(
    reports: TableStore,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS,
) -> DataFrame:
    """Return one key uniqueness summary row per table and write duplicate keys to ``repeated_<table>``."""
    reports.commit(
        {
            f"repeated_{name}": repeated_keys(df, keys[name])
            for name, df in tables.items()
        }
    )
    return union_all(
        quality.summarize_key_uniqueness(name, df, reports.read(f"repeated_{name}"))
        for name, df in tables.items()
    )


def _write_report(
    reports: TableStore,
    name: str,
    df: DataFrame,
    strict: bool,
    failing: Column | None = None,
) -> DataFrame:
    reports.commit({name: df})
    report = reports.read(name)
    if strict:
        require_no_violations(
            report if failing is None else report.filter(failing),
            f"{name} in {reports.root} has failures",
        )
    return report


# The audits that can fail, each with its input tables.
AUDITS = {
    "mart": (verify_mart, ("mart_technology", "mart_relation", "ask_log")),
    "relations": (gate_relations, ("mart_relation", "mart_technology")),
    "registries": (lint_registries, ("workspace_files",)),
    "diagrams": (lint_diagrams, ("workspace_files",)),
    "secrets": (scan_secrets, ("workspace_files",)),
    "locks": (check_locks, ("workspace_files",)),
    "snapshot-headers": (check_snapshot_headers, ("workspace_files",)),
    "snapshot-counts": (check_snapshot_counts, ("workspace_files",)),
    "chunk-evidence": (check_chunk_evidence, ("knowledge_chunks",)),
}
