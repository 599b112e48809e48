"""CLI job definitions.

Each function decorated with ``@job`` is a subcommand, and its parameters become the options. Pass a
:class:`Tables` as a directory of input tables and a :class:`TableStore` as its root path.
"""

import json
from argparse import ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lorelake.errors import GateError, require
from lorelake.operators import layers, search
from lorelake.operators import mart as mart_views
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.quality import detect_schema_drift
from lorelake.operators.rule_lists import get_referenced_tables
from lorelake.operators.text_index import TextIndex
from lorelake.plans import (
    asking,
    audits,
    build_merge,
    companies,
    conversations,
    landing,
    live_report,
    mart_load,
    models,
    relation_load,
    reporting,
    requests,
    retrieval,
    search_index,
)
from lorelake.plans import build as build_plan
from lorelake.plans import ingest as ingest_plan
from lorelake.plans.search_index import SearchIndex
from lorelake.plans.views import create_views, publish_to_catalog
from lorelake.queries.catalog import discover_queries
from lorelake.schemas import ENTITY_SCHEMAS, INPUT_SCHEMAS, schema
from lorelake.sources.bronze import stream_bronze, stream_deliveries
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.sources.inline import inline_table
from lorelake.sources.jdbc import Warehouse
from lorelake.sources.json_documents import parse_chunk_lines
from lorelake.sources.lake import query_files
from lorelake.sources.tables import Tables
from lorelake.sources.workspace import read_workspaces
from lorelake.storage import upkeep
from lorelake.storage.files import FileSystem
from lorelake.storage.manifest import MANIFEST
from lorelake.storage.store import TableStore
from lorelake.streaming import bronze as bronze_streams
from lorelake.streaming import conversations as conversation_streams
from lorelake.streaming import requests as request_streams
from lorelake.streaming.changes import ChangeSet
from lorelake.streaming.gold import gold_refresh_stream
from lorelake.streaming.runner import stream_table
from lorelake.streaming.search import index_stream

JOBS: dict[str, Callable] = {}

_CHUNK_ID_SCHEMA = schema("chunk_id")


def job(function: Callable) -> Callable:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def collect_workspaces(spark: SparkSession, root: str, data: Tables) -> None:
    """Build the workspace_files table from a directory tree laid out as <root>/<source_id>/<file_path>."""
    read_workspaces(spark, root).write.parquet(data.path("workspace_files"))


@job
def extract(data: Tables, out: str, manifest: str) -> DataFrame:
    """Extract the five entities from all Markdown sources to the landing zone and count sources by status."""
    return (
        landing.extract_to_landing(data.workspace_files, out, manifest)
        .read("sources")
        .groupBy("status")
        .count()
    )


@job
def import_use_cases(data: Tables, out: str) -> DataFrame:
    """Import company use cases from all workspaces and list the files that have no header."""
    return landing.import_use_cases(data.workspace_files, out).read("headerless_files")


@job
def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze: str,
    run_date: date,
    entities: Sequence[str] = tuple(ENTITY_SCHEMAS),
) -> DataFrame:
    """Ingest a landing batch into the Bronze partitions for its run date."""
    return ingest_plan.ingest(spark, landing_dir, bronze, run_date, entities)


@job
def backfill(
    spark: SparkSession,
    landing_dir: str,
    bronze: str,
    entities: Sequence[str] = tuple(ENTITY_SCHEMAS),
) -> DataFrame:
    """Backfill Bronze from multiple dated landing batches in one run."""
    return ingest_plan.backfill(spark, landing_dir, bronze, entities)


@job
def build(
    data: Tables,
    bronze: str,
    silver: str,
    gold: str,
    chunks: str,
    latest_only: bool = False,
) -> None:
    """Rebuild Silver, Gold and the retrieval chunks using the aliases and layer rules in --data."""
    zones = build_plan.Zones(bronze, silver, gold, chunks)
    build_plan.build(
        data.spark,
        zones,
        data.technology_alias,
        data.layer_rules,
        latest_only=latest_only,
    )


@job
def docs_to_mart(data: Tables, root: str, run_date: date, strict: bool = False) -> dict:
    """Extract, ingest, build and load in one run, and return the mart and chunk paths.

    With --strict, the load fails if a value violates the mart's required-value or length constraints.
    """
    input_dfs = (data.workspace_files, data.technology_alias, data.layer_rules)
    mart = mart_load.documents_to_mart(*input_dfs, root, run_date, strict)
    return {
        "mart": mart.root,
        "chunks": TableStore(data.spark, f"{root}/rag").paths("knowledge_chunks"),
    }


@job
def adopt_mart(data: Tables, mart: TableStore, complete: bool = False) -> None:
    """Initialize a mart from the existing technology and relation tables without copying them.

    With --complete, also add categories and companies, which makes all mart views available.
    """
    mart_load.adopt_mart(mart, data)
    if complete:
        mart_load.complete_mart(mart, data)


@job
def migrate(mart: TableStore) -> None:
    """Add technology keys and the request tables to a mart if they are missing."""
    mart_load.migrate(mart)


@job
def build_dimensions(data: Tables, mart: TableStore) -> None:
    """Rebuild the mart's date, source and evidence-type dimensions."""
    technologies_df = mart.read("dim_technology")
    relations_df = mart.read(relation_load.RELATIONS)
    build_plan.build_conformed_dimensions(
        mart, data.ask_log, technologies_df, relations_df
    )


@job
def publish(mart: TableStore, schema: str) -> dict:
    """Register the mart's tables and views in the catalog, where they reflect all subsequent loads."""
    return {"views": publish_to_catalog(mart, schema)}


@job
def cluster_mart(mart: TableStore, schema: str, buckets: int) -> None:
    """Publish the mart and bucket its technology and relation tables to avoid shuffling them in joins."""
    mart_load.cluster_mart(mart, schema, buckets)


@job
def merge_build(gold: TableStore, mart: TableStore) -> dict:
    """Insert a build's new technologies and relations into the mart, preserving existing ids."""
    return build_merge.merge_build(
        mart, gold.read("dim_technology"), gold.read(relation_load.RELATIONS)
    )


@job
def load_companies(data: Tables, mart: TableStore, work: TableStore) -> DataFrame:
    """Resolve companies from all workspaces and case studies, stage them in --work, and load them into the mart."""
    companies.resolve_companies(
        work, data.all_files(), mart.read("dim_technology"), data.technology_alias
    )
    companies.load_companies(mart, work)
    return companies.summarize_company_usage(mart)


@job
def compact(store: TableStore, tables: Sequence[str]) -> None:
    """Compact Parquet tables to one directory per partition. Loads and streams auto-compact their small directories."""
    non_parquet_tables = [
        name
        for name in tables
        if _resolve_choice(store.tables, name)["format"] != "parquet"
    ]
    require(
        not non_parquet_tables,
        f"rewriting {non_parquet_tables} would lose the order of their records",
    )
    upkeep.compact(store, tables)


@job
def export_warehouse(
    mart: TableStore, url: str, tables: Sequence[str] = mart_load.LOADED_TABLES
) -> None:
    """Export mart tables to a database over JDBC, overwriting tables with the same names."""
    Warehouse(url).overwrite({name: mart.read(name) for name in tables})


@job
def repair_relations(data: Tables, mart: TableStore, work: str) -> dict:
    """Extract relations from the data flows and insert those missing from the mart."""
    flows_df = data.as_stored("bronze_relation")
    aliases_df = data.as_stored("technology_alias")
    return relation_load.repair_relations(
        mart, flows_df, mart.read("dim_technology"), aliases_df, work
    )


@job
def record_requests(data: Tables, mart: TableStore, strict: bool = False) -> None:
    """Record newly logged requests in the mart; with --strict, record none if any violates the mart's constraints."""
    requests.record_requests(
        mart, data.ask_log, mart.read("dim_technology"), strict=strict
    )


@job
def ask(
    data: Tables, mart: TableStore, batch: str, index: TableStore | None = None
) -> DataFrame:
    """Answer the probe questions with citations and record each exactly once under the given batch name."""
    inputs = (
        data.probe_questions,
        _load_knowledge(data, index),
        mart.read("dim_technology"),
        data.technology_alias,
    )
    return asking.ask_and_record(
        mart, *inputs, batch, threshold=retrieval.get_guard_threshold(mart)
    )


@job
def reconcile(
    data: Tables, mart: TableStore, index: TableStore | None = None, again: bool = False
) -> dict:
    """Remove grounding from new out-of-domain requests using the mart's threshold; with --again, recheck all."""
    chunks = data.knowledge_chunks if index is None else SearchIndex.open(index).text
    guard_terms = build_guard_terms(mart.read("dim_technology"), data.technology_alias)
    threshold = retrieval.get_guard_threshold(mart)
    return requests.reconcile_out_of_domain(
        mart, data.ask_log, chunks, guard_terms, threshold, again
    )


@job
def load_requests(data: Tables, store: TableStore, consumer: TableStore) -> None:
    """Append new requests to a request table and deliver them to a downstream consumer."""
    requests.load_requests(store, data.ask_log)
    requests.deliver_new_requests(store, consumer)


@job
def store_conversations(data: Tables, store: TableStore) -> None:
    """Load sessions, messages and feedback from the logs into a conversation store."""
    conversations.store_conversations(store, data.ask_log, data.feedback_log)


@job
def sessions(store: TableStore, ids: Sequence[str] = ()) -> DataFrame:
    """Fetch sessions with their messages and feedback, optionally filtered by --ids."""
    return conversations.read_bundles(store, ids or None)


@job
def index_chunks(index: TableStore, jsonl: Sequence[str], embed: bool = False) -> dict:
    """Upsert published chunks into the search index; with --embed, compute their embeddings first."""
    return retrieval.index_chunks(index, list(jsonl), embed=embed)


@job
def withdraw_chunks(index: TableStore, ids: Sequence[str]) -> dict:
    """Delete chunks from the search index."""
    return {
        "withdrawn": search_index.withdraw_chunks(
            index, inline_table(index.spark, zip(ids), _CHUNK_ID_SCHEMA)
        )
    }


@job
def follow_chunks(
    chunks: TableStore,
    index: TableStore,
    embed: bool = False,
    interval: str | None = None,
) -> None:
    """Keep the search index in sync with the chunks that builds publish; without --interval, catch up and stop."""
    index_stream(index, chunks, embed, interval).awaitTermination()


@job
def search_chunks(
    data: Tables,
    index: TableStore,
    hits: int = search.DEFAULT_TOP_K,
    filtered: bool = False,
) -> DataFrame:
    """Run hybrid text and vector search on the index for the probe questions; with --filtered, apply their filters."""
    return SearchIndex.open(index).hybrid_search(data.probe_questions, hits, filtered)


@job
def settle_index(index: TableStore) -> None:
    """Compact the search index by removing the stale postings of replaced chunks."""
    search_index.compact_postings(index)


@job
def cluster_vectors(index: TableStore) -> None:
    """Cluster the search index's vectors for nearest-chunks. Subsequent loads keep the clusters up to date."""
    search_index.cluster_vectors(index)


@job
def nearest_chunks(
    data: Tables, index: TableStore, hits: int = search.DEFAULT_TOP_K
) -> DataFrame:
    """Run nearest-neighbor search on the clustered vectors for the probe questions."""
    return SearchIndex.open(index).nearest_chunks(data.probe_questions, hits)


@job
def calibrate(data: Tables, mart: TableStore) -> DataFrame:
    """Calibrate the domain guard threshold on labelled questions and save it to the mart if it is usable."""
    retrieval.calibrate_guard(mart, data.probe_questions, data.knowledge_chunks)
    return mart.read("calibration")


@job
def answer(
    data: Tables,
    mart: TableStore,
    index: TableStore | None = None,
    hits: int = search.DEFAULT_TOP_K,
    threshold: float | None = None,
) -> DataFrame:
    """Validate the probe questions, apply the domain guard, retrieve chunks and build citations.

    Without --index, search the knowledge_chunks table. --threshold defaults to the mart's threshold.
    """
    guard_terms = build_guard_terms(mart.read("dim_technology"), data.technology_alias)
    threshold = retrieval.get_guard_threshold(mart) if threshold is None else threshold
    retrieval.answer_questions(
        mart,
        data.probe_questions,
        _load_knowledge(data, index),
        guard_terms,
        hits,
        threshold,
    )
    return mart.read(retrieval.ANSWERS)


@job
def train_guard(data: Tables, store: TableStore) -> DataFrame:
    """Train the domain guard on labelled questions and score the request log."""
    models.learn_domain_guard(store, data.probe_questions, data.ask_log)
    return store.read(models.ACCURACY)


@job
def train_layers(data: Tables, store: TableStore) -> DataFrame:
    """Train a layer classifier on labelled chunks and predict a layer for every chunk."""
    models.learn_layers(store, data.knowledge_chunks)
    return store.read(models.ACCURACY)


@job
def refresh_report(data: Tables, store: TableStore) -> DataFrame:
    """Refresh the layer mapping, the technology explorer and the executive summary."""
    reporting.refresh_tables(store, reporting.ReportInputs.of(data))
    return store.read("executive_summary")


@job
def export_snapshot(data: Tables, out: str, mart: TableStore | None = None) -> dict:
    """Publish the report's four CSV outputs and return the manifest path.

    With --mart, read relations and requests from the mart, including all repairs and corrections.
    """
    inputs = (
        reporting.ReportInputs.of(data)
        if mart is None
        else reporting.ReportInputs.of_mart(mart, data)
    )
    return {"manifest": f"{reporting.export_snapshot(out, inputs).root}/{MANIFEST}"}


@job
def merge_snapshots(data: Tables, store: TableStore) -> None:
    """Update the request metrics in the workspaces' executive summaries."""
    reporting.merge_snapshots(
        store, data.workspace_files, data.ask_log, data.mart_technology
    )


@job
def explore(
    data: Tables, categories: Sequence[str] = (), sources: Sequence[str] = ()
) -> DataFrame:
    """List technologies with their best-matching layer, optionally filtered by category or source."""
    mapping_df = layers.layer_mapping(
        data.layer_sheet, data.knowledge_chunks, data.mart_technology
    )
    return layers.technology_explorer(
        data.mart_technology, mapping_df, categories or None, sources or None
    )


@job
def detail(data: Tables, ids: Sequence[str] = ()) -> DataFrame:
    """Fetch each technology's relations and use cases, optionally filtered by --ids."""
    use_cases_df = parse_company_use_cases(data.workspace_files)
    return mart_views.build_technology_detail(
        data.mart_technology, data.mart_relation, use_cases_df, ids or None
    )


@job
def check_schemas(data: Tables, tables: Sequence[str] = tuple(INPUT_SCHEMAS)) -> dict:
    """Check input tables for drift from their declared schemas; fail on a missing column or type mismatch."""
    drift = {
        name: detect_schema_drift(data.as_stored(name).schema, INPUT_SCHEMAS[name])
        for name in tables
    }
    drift = {name: columns for name, columns in drift.items() if columns}
    require(
        all(set(columns.values()) == {"extra"} for columns in drift.values()),
        f"schemas have drifted: {drift}",
    )
    return drift


@job
def prove_keys(data: Tables, reports: TableStore) -> DataFrame:
    """Report whether each main table's expected key is unique and store any duplicate keys."""
    return audits.audit_key_uniqueness(
        reports, {name: getattr(data, name) for name in audits.EXPECTED_KEYS}
    )


@job
def audit(
    data: Tables, reports: TableStore, checks: Sequence[str] = tuple(audits.AUDITS)
) -> None:
    """Run the audits and store all their reports, then fail if any audit failed."""
    failures = []
    for name in checks:
        audit_fn, table_names = _resolve_choice(audits.AUDITS, name)
        try:
            audit_fn(reports, *(getattr(data, table) for table in table_names))
        except GateError as exc:
            failures.append(str(exc))
    require(not failures, "\n".join(failures))


@job
def scan_chunk_files(data: Tables, strict: bool = False) -> DataFrame:
    """Read the workspaces' chunk files; with --strict, fail on a malformed line."""
    return parse_chunk_lines(data.workspace_files, strict)


@job
def check_rules(data: Tables, reports: TableStore, rules: str | None = None) -> None:
    """Validate tables in --data against the rules in a JSON file, defaulting to the built-in input rules."""
    fs = FileSystem(data.spark, data.data_dir)
    rule_list = (
        json.loads(FileSystem(data.spark, rules).read_text(rules))
        if rules
        else audits.INPUT_RULES
    )
    existing_tables = (
        name for name in get_referenced_tables(rule_list) if fs.exists(data.path(name))
    )
    audits.check_rules(
        reports, {name: data.as_stored(name) for name in existing_tables}, rule_list
    )


@job
def changes(store: TableStore, table: str, since: int = 0) -> DataFrame:
    """List a table's inserted (sign 1) and deleted (sign -1) rows since the given store version."""
    require(since <= store.version, f"{store.root} is only at version {store.version}")
    return ChangeSet(store.at(since), store).rows(table)


@job
def waiting_feedback(store: TableStore) -> DataFrame:
    """List pending feedback whose matching request has not yet reached the feedback stream."""
    return conversation_streams.read_pending_feedback(store)


@job
def follow_mart(
    mart: TableStore, report: TableStore, interval: str | None = None
) -> None:
    """Keep a report in sync with the mart's requests and corrections; without --interval, catch up and verify."""
    request_streams.mart_report_stream(report, mart, interval).awaitTermination()
    live_report.verify_report(report, mart)


@job
def stream(
    name: str, data: Tables, inbox: str, store: TableStore, interval: str | None = None
) -> None:
    """Stream from <inbox>/ask_log and <inbox>/feedback_log, or from a Bronze zone for claims, gold and relations.

    Without a trigger --interval, such as "1 second", the stream processes all available data and stops.
    """

    def read_logs(*tables: str) -> list[DataFrame]:
        return [
            stream_table(data.spark, table, f"{inbox}/{table}")
            for table in ("ask_log", *tables)
        ]

    def load_guard() -> tuple[TextIndex, DataFrame, float]:
        guard_terms = build_guard_terms(
            store.read("dim_technology"), data.technology_alias
        )
        return (
            TextIndex.of(data.knowledge_chunks),
            guard_terms,
            retrieval.get_guard_threshold(store),
        )

    read_deliveries = partial(stream_deliveries, data.spark, inbox, "technology")
    stream_factories = {
        "requests": lambda: request_streams.record_request_stream(
            store, *read_logs(), data.mart_technology, interval
        ),
        "guarded-requests": lambda: request_streams.guarded_request_stream(
            store, *read_logs(), *load_guard(), interval
        ),
        "daily-summary": lambda: request_streams.daily_summary_stream(
            store, *read_logs(), interval
        ),
        "snapshot": lambda: request_streams.snapshot_stream(
            store, *read_logs(), data.mart_technology, interval
        ),
        "sessions": lambda: conversation_streams.session_stream(
            store, *read_logs(), interval
        ),
        "conversations": lambda: conversation_streams.conversation_stream(
            store, *read_logs("feedback_log"), interval
        ),
        "feedback": lambda: conversation_streams.feedback_match_stream(
            store, *read_logs("feedback_log"), interval
        ),
        "claims": lambda: bronze_streams.claim_stream(
            store, read_deliveries(), interval
        ),
        "gold": lambda: gold_refresh_stream(
            store, read_deliveries(), data.technology_alias, interval
        ),
        "relations": lambda: bronze_streams.relation_stream(
            store,
            stream_bronze(data.spark, inbox, "relation"),
            data.mart_technology,
            data.technology_alias,
            interval,
        ),
    }
    _resolve_choice(stream_factories, name)().awaitTermination()


@job
def query(name: str, data: Tables) -> DataFrame:
    """Run a predefined query by name."""
    return _resolve_choice(discover_queries(), name)(data.spark, data.data_dir)


@job
def sql(
    spark: SparkSession,
    text: str,
    files: Sequence[str] = (),
    mart: TableStore | None = None,
) -> DataFrame:
    """Run SQL on a mart's tables and views, or on --files name=path, referenced in the query as {name}."""
    if mart is not None:
        create_views(mart)
    return query_files(spark, text, **dict(pair.split("=", 1) for pair in files))


def _load_knowledge(
    data: Tables, index: TableStore | None
) -> retrieval.KnowledgeSource:
    return data.knowledge_chunks if index is None else SearchIndex.open(index)


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise ArgumentTypeError(
            f"unknown name {name!r}; choose from {', '.join(choices)}"
        )
    return choices[name]
