"""Streaming jobs for the request fact and bridge tables, the daily summary, and the log and mart reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from lorelake.operators import operations
from lorelake.operators.frames import union_all
from lorelake.operators.grounding import DEFAULT_THRESHOLD
from lorelake.operators.increments import signed
from lorelake.operators.ordinals import with_position
from lorelake.operators.requests import ARRIVAL_ORDER, MEASURES, select_request_columns
from lorelake.operators.text_index import TextIndex
from lorelake.plans.live_report import (
    REPORT,
    LiveSnapshot,
    compute_grounding_deltas,
    build_report_rows,
    update_running_counts,
)
from lorelake.plans.requests import (
    BRIDGE,
    REQUEST_DATE_COLUMN,
    FACTS,
    RECORDED_COLUMNS,
    reconcile_out_of_domain,
    record_requests,
)
from lorelake.schemas import MART
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize, materialize_with_metrics
from lorelake.storage.store import CommitMetadata, Snapshot, TableStore
from lorelake.streaming.changes import ChangeSet, stream_changes
from lorelake.streaming.runner import start

DAILY_SUMMARY = "daily_summary"

_DAYS = "daily_counts"
_GROUNDING = "grounding_counts"
_TOTALS = "total_counts"
_TECHNOLOGIES = "dim_technology"


def record_request_stream(
    mart: TableStore,
    asks: DataFrame,
    technologies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each batch of incoming requests into the mart with :func:`record_requests`."""

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        record_requests(mart, batch_df, technologies, metadata)

    return start(
        "requests",
        select_request_columns(asks, *RECORDED_COLUMNS),
        mart,
        process_batch,
        interval,
    )


def guarded_request_stream(
    mart: TableStore,
    asks: DataFrame,
    index: TextIndex,
    terms: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Record incoming requests against the mart's technologies, then reconcile each batch's out-of-domain requests.

    Reconciliation is a separate commit. If the stream stops between the two commits, it runs after the restart.
    """
    terms = materialize(terms)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        record_requests(mart, batch_df, mart.read(_TECHNOLOGIES), metadata)

    def reconcile_batch(batch_df: DataFrame) -> None:
        reconcile_out_of_domain(mart, batch_df, index, terms, threshold)

    asks = select_request_columns(asks, *RECORDED_COLUMNS, "requested_at", "question")
    return start(
        "requests", asks, mart, process_batch, interval, afterwards=reconcile_batch
    )


def daily_summary_stream(
    store: TableStore, asks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert changed days into the daily summary. Spark's state store holds the seen request IDs and daily counts."""

    def process_batch(daily_counts: DataFrame, metadata: CommitMetadata) -> None:
        unchanged = (
            stored.join(daily_counts, REQUEST_DATE_COLUMN, "anti")
            for stored in store.read_present(DAILY_SUMMARY)
        )
        store.commit(
            {
                DAILY_SUMMARY: union_all(
                    [operations.compute_daily_averages(daily_counts), *unchanged]
                ).orderBy(REQUEST_DATE_COLUMN)
            },
            marks=metadata,
        )

    requests = select_request_columns(
        asks, REQUEST_DATE_COLUMN, *MEASURES
    ).dropDuplicates(["request_id"])
    return start(
        "daily_summary",
        operations.aggregate_request_counts(requests, REQUEST_DATE_COLUMN),
        store,
        process_batch,
        interval,
        state="update",
    )


def snapshot_stream(
    store: TableStore,
    asks: DataFrame,
    technologies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the report's three request outputs together after each log batch that contains new requests.

    Spark's state store deduplicates requests, only the last part of the detail output changes, and the other two
    outputs use running counts, so refresh time doesn't grow with history. The ``synced_requests`` metadata key
    tracks progress. To include corrections, stream from the mart with :func:`mart_report_stream` instead.
    """
    snapshot = LiveSnapshot(store, technologies)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        synced_count = store.marks.get("synced_requests", 0)
        new_count = batch_df.count()
        if synced_count and not new_count:
            store.commit(marks=metadata)
            return
        technology_ids = batch_df.select(
            explode("technology_ids").alias("technology_id")
        )
        grounding_counts = update_running_counts(
            store,
            _GROUNDING,
            operations.grounding_counts(technology_ids),
            "technology_id",
        )
        totals = update_running_counts(
            store, _TOTALS, operations.aggregate_request_counts(batch_df)
        )
        snapshot.publish(
            totals,
            operations.resolve_grounded_technologies(grounding_counts, technologies),
            signed(
                [
                    with_position(
                        batch_df, ARRIVAL_ORDER, "request_key", synced_count + 1
                    )
                ],
                [],
            ),
            {_TOTALS: totals, _GROUNDING: grounding_counts},
            {**metadata, "synced_requests": synced_count + new_count},
        )

    requests = select_request_columns(
        asks,
        "request_timestamp",
        "logged_at",
        *MEASURES,
        "model_name",
        "technology_ids"
    )
    return start(
        "snapshot",
        requests.dropDuplicates(["request_id"]),
        store,
        process_batch,
        interval,
        state="append",
    )


def mart_report_stream(
    report_store: TableStore, mart: Snapshot, interval: str | None = None
) -> StreamingQuery:
    """Keep ``request_report`` and the three CSV outputs in sync with the mart's fact and bridge tables.

    The stream is independent of the log and of the mart's writer. A correction retracts the old rows and adds the
    new ones as signed deltas, so it refreshes the report just as new requests do and reads only the affected days.
    """
    snapshot = LiveSnapshot(report_store, mart.read(_TECHNOLOGIES))

    def apply_changes(changes: ChangeSet, metadata: CommitMetadata) -> None:
        if REPORT in report_store and not changes.partitions(
            FACTS, BRIDGE, _TECHNOLOGIES
        ):
            report_store.commit(marks=metadata)
            return
        fact_deltas, grounding_deltas = _request_changes(changes)

        def update_counts(table: str, deltas: DataFrame, group_col: str) -> DataFrame:
            counts = update_running_counts(
                report_store,
                table,
                operations.aggregate_request_deltas(deltas, group_col),
                group_col,
            )
            return materialize(counts.filter("request_count > 0"))

        daily_counts, grounding_counts = run_concurrently(
            report_store.spark,
            lambda: update_counts(_DAYS, fact_deltas, REQUEST_DATE_COLUMN),
            lambda: update_counts(_GROUNDING, grounding_deltas, "technology_key"),
        )
        technologies = changes.later.read(_TECHNOLOGIES)
        grounded_request_counts = grounding_counts.selectExpr(
            "technology_key", "request_count AS grounded_request_count"
        )
        snapshot.publish(
            operations.sum_counts(daily_counts.drop(REQUEST_DATE_COLUMN)),
            operations.resolve_grounded_technologies(
                grounded_request_counts, technologies
            ),
            fact_deltas,
            {
                _DAYS: daily_counts,
                _GROUNDING: grounding_counts,
                REPORT: build_report_rows(daily_counts, grounding_counts, technologies),
            },
            {**metadata, "synced_requests": changes.later.rows(FACTS)},
        )

    return stream_changes("mart_report", mart, report_store, apply_changes, interval)


def _request_changes(changes: ChangeSet) -> tuple[DataFrame, DataFrame]:
    """Return the signed fact deltas and the grounding deltas, which pair a technology with a request's measures."""

    def materialize_deltas(name: str) -> tuple[DataFrame, int | None]:
        deltas, metrics = materialize_with_metrics(
            changes.rows(name, MART[name]), first_key=F.min("request_key")
        )
        return deltas, metrics["first_key"]

    (fact_deltas, bridge_deltas), min_keys = zip(
        *run_concurrently(
            changes.later.spark,
            lambda: materialize_deltas(FACTS),
            lambda: materialize_deltas(BRIDGE),
        )
    )

    def scan_affected_range(mart: Snapshot, name: str) -> DataFrame:
        pruned_df = mart.scan(
            name, mart.folders(name, changes.partitions(FACTS, BRIDGE)), MART[name]
        )
        return pruned_df.filter(
            col("request_key") >= min(set(min_keys) - {None}, default=0)
        )

    return fact_deltas, compute_grounding_deltas(
        fact_deltas,
        bridge_deltas,
        scan_affected_range(changes.later, FACTS),
        scan_affected_range(changes.earlier, BRIDGE),
    )
