"""Maintain the request report incrementally by applying deltas instead of recomputing it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from lorelake.errors import require
from lorelake.operators import operations
from lorelake.operators.frames import union_all
from lorelake.operators.increments import materialize_with_partitions
from lorelake.operators.requests import DETAIL_COLUMNS, MEASURES
from lorelake.operators.snapshots import format_snapshot
from lorelake.plans.reporting import (
    DETAIL_FILE,
    GROUNDED_FILE,
    SUMMARY_FILE,
    sort_by_grounding_count,
    summary_defaults,
)
from lorelake.plans.requests import REQUEST_DATE_COLUMN, FACTS
from lorelake.schemas import MART
from lorelake.storage.manifest import write_manifest
from lorelake.storage.store import (
    CommitMetadata,
    PartitionedWrite,
    Snapshot,
    TableStore,
)

REPORT = "request_report"
# Request keys per range partition of the detail table. An update rewrites only the affected partitions.
KEYS_PER_PART = 100_000


class LiveSnapshot:
    """Publisher for the report's three request-related CSV outputs.

    Other summary metrics keep their stored values, falling back to :func:`summary_defaults`.
    """

    def __init__(self, store: TableStore, technologies: DataFrame):
        stored_summary = (
            store.read(SUMMARY_FILE).first().asDict() if SUMMARY_FILE in store else {}
        )
        self._store = store
        self._standing = summary_defaults(technologies) | stored_summary
        if stored_summary:
            write_manifest(store)

    def publish(
        self,
        totals: DataFrame,
        grounded: DataFrame,
        requests: DataFrame,
        tables: Mapping[str, DataFrame],
        marks: CommitMetadata,
    ) -> None:
        """Atomically replace all outputs and any additional ``tables``, then rewrite the manifest.

        ``totals`` holds the cumulative request counts, and ``requests`` the signed deltas to the detail table.
        """
        kpis = format_snapshot(operations.compute_request_kpis(totals))
        baseline_columns = {
            name: lit(value).cast("string").alias(name)
            for name, value in self._standing.items()
        }
        summary_columns = (
            name if name in kpis.columns else column
            for name, column in baseline_columns.items()
        )
        outputs = {
            SUMMARY_FILE: kpis.select(*summary_columns),
            GROUNDED_FILE: format_snapshot(sort_by_grounding_count(grounded)),
        }

        def audit(staged: Snapshot) -> None:
            require(
                staged.rows(DETAIL_FILE) == marks["synced_requests"],
                "the detail doesn't have every request once",
            )

        formats = dict.fromkeys((*outputs, DETAIL_FILE), "csv")
        detail_writes = {DETAIL_FILE: self._revised_detail(requests)}
        self._store.commit(
            {**tables, **outputs},
            detail_writes,
            formats=formats,
            marks=marks,
            audit=audit,
        )
        write_manifest(self._store)

    def _revised_detail(self, requests: DataFrame) -> PartitionedWrite:
        partition_expr = (
            f"lpad(string(bigint(RequestKey) DIV {KEYS_PER_PART}), 12, '0')"
        )
        deltas = format_snapshot(
            requests.withColumn("feedback_score", lit(None)).select(
                *DETAIL_COLUMNS, "sign"
            )
        )
        deltas, partitions = materialize_with_partitions(deltas, partition_expr)
        detail_df = deltas.filter("Sign = '1'").drop("Sign")
        folders = self._store.folders(DETAIL_FILE, partitions)
        if "synced_requests" in self._store.marks:
            detail_df = detail_df.union(
                self._store.scan(DETAIL_FILE, folders).join(
                    deltas, "RequestKey", "anti"
                )
            )
        return PartitionedWrite(
            detail_df, partition_expr, folders, order=["bigint(RequestKey)"]
        )


def update_running_counts(
    store: Snapshot, table: str, counts: DataFrame, *by: str
) -> DataFrame:
    """Return the stored counts with the signed deltas in ``counts`` applied."""
    return operations.sum_counts(union_all([counts, *store.read_present(table)]), *by)


def compute_grounding_deltas(
    fact_changes: DataFrame,
    bridge_changes: DataFrame,
    facts_after: DataFrame,
    bridge_before: DataFrame,
) -> DataFrame:
    """Compute the bridge-fact join delta from bridge inserts and deletes, plus fact changes for existing bridge rows."""
    deltas = (
        bridge_changes.join(facts_after, "request_key"),
        bridge_before.join(fact_changes, "request_key"),
    )
    return union_all(df.select("technology_key", *MEASURES, "sign") for df in deltas)


def build_report_rows(
    days: DataFrame, grounding_counts: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Build a grand total row, one row per day and one row per grounded technology from the running counts."""

    def build_scope_rows(counts: DataFrame, scope: str, subject: Column) -> DataFrame:
        return counts.select(
            lit(scope).alias("scope"),
            subject.cast("string").alias("subject"),
            "request_count",
            "success_count",
            col("citation_request_count").alias("citation_count"),
            zeroifnull(operations.mean_latency()).alias("avg_latency_ms"),
        )

    technology_counts = grounding_counts.join(
        technologies.select("technology_key", "technology_id"), "technology_key"
    )
    return union_all(
        [
            build_scope_rows(
                operations.sum_counts(days.drop(REQUEST_DATE_COLUMN)), "all", lit("")
            ),
            build_scope_rows(days, "day", col(REQUEST_DATE_COLUMN)),
            build_scope_rows(technology_counts, "technology", col("technology_id")),
        ]
    )


def verify_report(report: Snapshot, mart: Snapshot) -> None:
    """Raise :class:`GateError` unless the report's counts match the fact table at the last synced version."""
    facts = mart.at(report.marks["mart_report_version"]).read(FACTS, MART[FACTS])
    expected = facts.agg(count("*"), count_if("citation_flag")).first()
    reported_counts = (
        report.read(REPORT)
        .filter("scope = 'all'")
        .select("request_count", "citation_count"),
        report.read(SUMMARY_FILE).selectExpr(
            "bigint(AIRequests)", "bigint(CitationRequests)"
        ),
        report.read(DETAIL_FILE).selectExpr(
            "count(*)", "count_if(CitationFlag = 'true')"
        ),
    )
    for name, actual in zip((REPORT, SUMMARY_FILE, DETAIL_FILE), reported_counts):
        require(
            actual.first() == expected,
            f"{name} doesn't show the fact's {tuple(expected)} requests and citations",
        )
