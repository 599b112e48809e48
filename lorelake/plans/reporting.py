"""Build the helper tables and CSV snapshots consumed by the BI report."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    posexplode,
    substring_index,
)

from lorelake.errors import require
from lorelake.functions.csv_text import records
from lorelake.operators import operations, snapshots
from lorelake.operators.conversations import filter_accepted_feedback, get_latest_scores
from lorelake.operators.joins import lookup_join
from lorelake.operators.layers import layer_mapping, technology_explorer
from lorelake.operators.mart import summarize_catalogue, executive_summary
from lorelake.operators.requests import (
    MEASURES,
    deduplicate_requests,
    extract_grounding_pairs,
    build_request_detail,
    request_detail,
)
from lorelake.plans.relation_load import RELATIONS
from lorelake.plans.requests import BRIDGE, FACTS
from lorelake.schemas import INT, schema
from lorelake.session import run_concurrently
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.sources.inline import inline_table
from lorelake.sources.tables import Tables
from lorelake.storage.manifest import read_manifest, write_manifest
from lorelake.storage.scratch import materialize
from lorelake.storage.store import Snapshot, TableStore

SUMMARY_FILE = "ExecutiveSummary.csv"
EXPLORER_FILE = "TechnologyExplorer.csv"
DETAIL_FILE = "AIRequestDetail.csv"
GROUNDED_FILE = "GroundedTechnology.csv"


@dataclass(frozen=True)
class ReportInputs:
    """Input DataFrames for the report.

    ``requests`` is deduplicated, ``grounding`` holds request counts per technology, and ``detail`` is a callable
    that builds the request detail on demand.
    """

    technologies: DataFrame
    relations: DataFrame
    layer_sheet: DataFrame
    chunks: DataFrame
    use_cases: DataFrame
    requests: DataFrame
    grounding: DataFrame
    detail: Callable[[], DataFrame]

    @classmethod
    def of(cls, tables: Tables) -> "ReportInputs":
        """Build inputs directly from the source tables, including all logged requests. The feedback log is optional."""
        return cls(
            tables.mart_technology,
            tables.mart_relation,
            tables.layer_sheet,
            tables.knowledge_chunks,
            parse_company_use_cases(tables.workspace_files),
            deduplicate_requests(tables.ask_log, *MEASURES),
            operations.grounding_counts(extract_grounding_pairs(tables.ask_log)),
            lambda: request_detail(tables.ask_log, _get_feedback_scores(tables)),
        )

    @classmethod
    def of_mart(cls, mart: Snapshot, tables: Tables) -> "ReportInputs":
        """Build inputs using the mart's technologies, relations, requests and bridge, with all corrections applied."""
        facts = mart.read(FACTS)
        return cls(
            mart.read("dim_technology"),
            mart.read(RELATIONS),
            tables.layer_sheet,
            tables.knowledge_chunks,
            parse_company_use_cases(tables.workspace_files),
            facts,
            operations.grounding_counts(mart.read(BRIDGE), "technology_key"),
            lambda: build_request_detail(facts, _get_feedback_scores(tables)),
        )

    def grounded(self) -> DataFrame:
        return operations.resolve_grounded_technologies(
            self.grounding, self.technologies
        )


def refresh_tables(store: TableStore, inputs: ReportInputs) -> None:
    """Overwrite ``layer_mapping``, ``technology_explorer`` and ``executive_summary``, and refresh both report views."""

    def audit(staged: Snapshot) -> None:
        require(
            staged.rows("layer_mapping") > 0,
            "neither the sheet nor the chunks map any technology to a layer",
        )
        require(
            staged.rows("technology_explorer") == inputs.technologies.count(),
            "the explorer lost or gained rows",
        )

    _, detail = run_concurrently(
        store.spark,
        lambda: store.commit(_build_helper_tables(inputs), audit=audit),
        inputs.detail,
    )
    detail.createOrReplaceTempView("vw_report_request_detail")
    inputs.grounded().createOrReplaceTempView("vw_report_grounded_technology")


def export_snapshot(output_dir: str, inputs: ReportInputs) -> TableStore:
    """Publish the four CSV outputs atomically, after reading back and validating each one.

    Each output is split into part files with their own headers, so no single task has to write a whole
    table. The :mod:`~lorelake.storage.manifest` lists the part files in order.
    """
    store = TableStore(inputs.requests.sparkSession, output_dir, "csv")
    helper_tables, detail, (request_count, cited_count) = run_concurrently(
        store.spark,
        partial(_build_helper_tables, inputs),
        inputs.detail,
        inputs.requests.agg(count("*"), count_if("citation_flag")).first,
    )
    tables = {
        SUMMARY_FILE: helper_tables["executive_summary"],
        EXPLORER_FILE: helper_tables["technology_explorer"].orderBy("technology_key"),
        DETAIL_FILE: detail.orderBy("request_key"),
        GROUNDED_FILE: sort_by_grounding_count(inputs.grounded()),
    }

    def audit(staged: Snapshot) -> None:
        count_flagged = staged.read(DETAIL_FILE).filter("CitationFlag = 'true'").count
        summary, flagged_count, *row_counts = run_concurrently(
            store.spark,
            staged.read(SUMMARY_FILE).first,
            count_flagged,
            *(staged.read(name).count for name in tables),
        )
        for name, row_count in zip(tables, row_counts):
            require(
                row_count == staged.rows(name),
                f"{name} has {row_count} records for {staged.rows(name)} rows",
            )
        require(
            staged.rows(DETAIL_FILE) == request_count,
            f"the detail doesn't have the {request_count} requests",
        )
        require(
            flagged_count == int(summary.CitationRequests) == cited_count,
            f"the outputs don't show the {cited_count} cited requests",
        )

    store.commit(
        {name: snapshots.format_snapshot(df) for name, df in tables.items()},
        audit=audit,
    )
    write_manifest(store)
    return store


def read_snapshot_records(snapshot: Snapshot) -> DataFrame:
    """Read the raw CSV records from the files in the manifest, skipping headers, and number them per output."""
    parts = [
        (name, *part)
        for name, output in read_manifest(snapshot).items()
        for part in enumerate(output["files"])
    ]
    # A task reuses the same file name across partitions, so include the parent directory in the file key.
    file_entries = [
        (name, part_number, "/".join(path.split("/")[-2:]))
        for name, part_number, path in parts
    ]
    file_key = substring_index("_metadata.file_path", "/", -2)
    file_contents = snapshot.spark.read.text(
        [f"{snapshot.root}/{path}" for *_, path in parts], wholetext=True
    )
    csv_records = file_contents.select(file_key, posexplode(records("value"))).toDF(
        "file", "line", "record_text"
    )
    csv_records = materialize(csv_records.filter("line > 0"))

    # The files are already sorted, so a record's number is its position plus the record count of the preceding parts.
    files = inline_table(
        snapshot.spark, file_entries, schema("file_name", ("part", INT), "file")
    )
    offset = F.sum("count").over(Window.partitionBy("file_name").orderBy("part")) - col(
        "count"
    )
    files = files.join(csv_records.groupBy("file").count(), "file").select(
        "file", "file_name", offset.alias("before")
    )
    with_offsets = lookup_join(csv_records, materialize(files), "file", "inner")
    return with_offsets.select(
        "file_name", (col("before") + col("line")).alias("record_number"), "record_text"
    )


def summary_defaults(technologies: DataFrame) -> dict[str, str]:
    """Return defaults for the ten summary columns: catalogue metrics where available, otherwise zero."""
    return dict.fromkeys(snapshots.SUMMARY_HEADERS, "0") | _cells(
        summarize_catalogue(technologies)
    )


def merge_snapshots(
    store: TableStore, files: DataFrame, ask_log: DataFrame, technologies: DataFrame
) -> None:
    """Refresh the request KPIs in every executive summary and write the result to ``workspace_files``."""
    current_kpis = operations.compute_request_kpis(
        operations.aggregate_request_counts(deduplicate_requests(ask_log, *MEASURES))
    )
    overrides, defaults = run_concurrently(
        store.spark,
        partial(_cells, current_kpis),
        partial(summary_defaults, technologies),
    )
    store.commit(
        {"workspace_files": snapshots.merge_summaries(files, overrides, defaults)},
        audit=lambda staged: require(
            staged.rows("workspace_files") > 0, "no workspace has an executive summary"
        ),
    )


def sort_by_grounding_count(grounded: DataFrame) -> DataFrame:
    """Sort grounded technologies in report order: by request count descending, then by name and ID."""
    return grounded.orderBy(
        desc("grounded_request_count"), "technology_name", "technology_id"
    )


def _build_helper_tables(inputs: ReportInputs) -> dict[str, DataFrame]:
    mapping = materialize(
        layer_mapping(inputs.layer_sheet, inputs.chunks, inputs.technologies)
    )
    return {
        "layer_mapping": mapping,
        "technology_explorer": technology_explorer(inputs.technologies, mapping),
        "executive_summary": executive_summary(
            inputs.technologies,
            inputs.relations,
            inputs.use_cases,
            mapping,
            inputs.requests,
        ),
    }


def _get_feedback_scores(tables: Tables) -> DataFrame:
    return get_latest_scores(filter_accepted_feedback(tables.optional("feedback_log")))


def _cells(figures: DataFrame) -> dict[str, str]:
    return snapshots.format_snapshot(figures).first().asDict()
