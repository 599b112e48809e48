"""Tests for the request, conversation and reporting jobs. All chat turns and feedback are synthetic."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lorelake.errors import GateError
from lorelake.operators.conversations import get_latest_scores
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.layers import technology_explorer
from lorelake.operators.mart import build_technology_detail
from lorelake.operators.requests import build_interaction_facts
from lorelake.operators.snapshots import SUMMARY_HEADERS
from lorelake.plans import conversations, mart_load, reporting, requests
from lorelake.plans.views import create_views, publish_to_catalog
from lorelake.queries import reporting_sql, requests_sql
from lorelake.queries.reporting import merge_layer_mapping
from lorelake.queries.sql_text import with_ctes
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.storage.store import TableStore
from tests.helpers import DAY, at, table_from_columns, hit, rows, table, values
from tests.oracle import assert_same_rows, run_sql


@pytest.fixture
def technologies(spark):
    return table_from_columns(
        spark,
        "mart_technology",
        technology_name=["Tessark", "Quendal"],
        technology_key=[10, 20],
    )


def test_record_requests_is_atomic_and_idempotent(spark, store, technologies):
    hits = [[hit("C1", "T1", "T2"), hit("C2", "T1")], [hit("C1", "T1", "T9")], None]
    log = table_from_columns(spark, "ask_log", hits=hits)
    requests.record_requests(store, log.filter("request_id != 'r3'"), technologies)
    requests.record_requests(store, log.union(log), technologies)
    assert rows(store.read(requests.FACTS), "request_key", "request_id") == [
        (1, "r1"),
        (2, "r3"),
    ]
    assert rows(store.read(requests.BRIDGE)) == [(1, 10, DAY), (1, 20, DAY)]
    assert rows(store.read(requests.REJECTED)) == [
        ("r2", DAY, "unknown_technology", ["T9"])
    ]
    assert not any("question" in store.read(name).columns for name in store.tables)

    store.commit({"dim_technology": technologies})
    conversations.store_conversations(
        store,
        feedback_log=table(spark, "feedback_log", {"interaction_id": "r1", "score": 1}),
    )
    create_views(store)
    assert rows(spark.table("vw_request_detail"), "request_key", "feedback_score") == [
        (1, 1),
        (2, None),
    ]
    assert rows(spark.table("vw_grounded_technology")) == [
        ("T1", "Tessark", 1),
        ("T2", "Quendal", 1),
    ]


def test_bridge_inconsistent_with_grounding_is_not_published(
    spark, store, technologies
):
    duplicate_keys = technologies.withColumn("technology_key", lit(10).cast("bigint"))
    with pytest.raises(GateError, match="bridge"):
        requests.record_requests(
            store, table(spark, "ask_log", {"hits": [hit("C1", "T1")]}), duplicate_keys
        )
    assert not TableStore(spark, store.root).tables


def test_reconciliation_updates_only_out_of_domain_requests(spark, store, technologies):
    log = table_from_columns(
        spark,
        "ask_log",
        question=["About TESSARK", "Best soup?"],
        hits=[[hit("C1", "T1", "T2")]] * 2,
    )
    requests.record_requests(store, log, technologies)
    guard_inputs = table(
        spark, "knowledge_chunks", {"content": "lake"}
    ), build_guard_terms(technologies, table(spark, "technology_alias"))
    assert requests.reconcile_out_of_domain(store, log, *guard_inputs) == {
        "facts_updated": 1,
        "bridge_rows_deleted": 2,
    }
    assert requests.reconcile_out_of_domain(store, log, *guard_inputs) == {
        "facts_updated": 0,
        "bridge_rows_deleted": 0,
    }
    facts = rows(
        store.read(requests.FACTS),
        "request_id",
        "citation_flag",
        "retrieved_chunk_count",
    )
    assert facts == [("r1", True, 1), ("r2", False, 1)] and values(
        store.read(requests.BRIDGE), "request_key"
    ) == [1, 1]
    requests.record_requests(store, log, technologies)
    assert store.rows(requests.BRIDGE) == 2


def test_late_request_is_delivered_exactly_once(spark, tmp_path):
    log = table(
        spark,
        "ask_log",
        {"requested_at": at(days=5)},
        {"requested_at": at(), "logged_at": at(days=6)},
    )
    for batch in (log.filter("request_id = 'r1'"), log, log):
        source, consumer = (
            TableStore(spark, str(tmp_path / name)) for name in ("source", "consumer")
        )
        requests.load_requests(source, batch)
        requests.deliver_new_requests(source, consumer)
    received = rows(
        consumer.read(requests.REQUESTS), "request_id", "request_key", "run_number"
    )
    assert (
        received == [("r1", 1, 1), ("r2", 2, 2)]
        and len(source.paths(requests.REQUESTS)) == 2
    )


def test_session_upsert_handles_out_of_order_and_duplicate_batches(spark, store):
    newest, middle, oldest = (
        table(
            spark,
            "ask_log",
            {"requested_at": at(hours=hour), "user_id": user, "channel": channel},
        )
        for hour, user, channel in [
            (3, " ", None),
            (2, " Kim ", None),
            (1, "Lee", "web"),
        ]
    )
    for batch in (newest, middle, oldest, middle):
        conversations.upsert_sessions(store, batch)
    assert rows(conversations.read_sessions(store)) == [
        ("s1", "Kim", "web", at(hours=1), at(hours=3))
    ]


def test_conversations_are_stored_idempotently_and_read_by_session(spark, store):
    ask_log = table_from_columns(
        spark,
        "ask_log",
        session_id=["s1", "s2"],
        question=["Hi", "Other"],
        answer=["Hello", None],
    )
    feedback_log = table_from_columns(
        spark,
        "feedback_log",
        interaction_id=["r1", "r1"],
        score=[1, 4],
        comment_text=["Good", "Wild"],
    )
    for _ in range(2):
        conversations.store_conversations(store, ask_log, feedback_log)
    assert (
        len(set(values(store.read(conversations.MESSAGES), "message_id")))
        == store.rows(conversations.MESSAGES)
        == 4
    )
    assert values(store.read(conversations.REFUSED_FEEDBACK), "outcome") == [
        "bad_score"
    ]
    assert rows(
        conversations.read_bundles(store, ["s1"]),
        "entry_kind",
        "entry_number",
        "entry_text",
    ) == [
        ("feedback", 1, "Good"),
        ("message", 1, "Hi"),
        ("message", 2, "Hello"),
    ]


def test_multipart_snapshot_preserves_order_and_headers(tiny, tmp_path, as_if_large):
    snapshot = reporting.export_snapshot(str(tmp_path), reporting.ReportInputs.of(tiny))
    expected = run_sql(reporting_sql.EXPORT_BI_SNAPSHOT, tiny.data_dir)
    assert_same_rows(reporting.read_snapshot_records(snapshot).toArrow(), expected)

    def read_parts(name):
        part_files = sorted(Path(*snapshot.paths(name)).glob("*.csv"))
        return [
            list(csv.DictReader(part.read_text(encoding="utf-8").splitlines()))
            for part in part_files
        ]

    keys = [
        int(record["RequestKey"])
        for part in read_parts(reporting.DETAIL_FILE)
        for record in part
    ]
    assert len(read_parts(reporting.DETAIL_FILE)) > 1 and keys == list(
        range(1, len(keys) + 1)
    )
    assert tuple(read_parts(reporting.SUMMARY_FILE)[0][0]) == SUMMARY_HEADERS


def test_merge_snapshots_is_idempotent_and_requires_target_workspace(tiny, store):
    def run_merge(files):
        reporting.merge_snapshots(store, files, tiny.ask_log, tiny.mart_technology)
        return store.read("workspace_files")

    first_result = run_merge(tiny.workspace_files)
    assert rows(run_merge(first_result)) == rows(first_result)
    with pytest.raises(GateError, match="no workspace"):
        run_merge(tiny.workspace_files.limit(0))


def test_report_refresh_requires_layer_mapping(spark, tiny, store):
    empty_inputs = {
        "layer_sheet": table(spark, "layer_sheet"),
        "chunks": table(spark, "knowledge_chunks"),
    }
    with pytest.raises(GateError, match="layer"):
        reporting.refresh_tables(
            store, replace(reporting.ReportInputs.of(tiny), **empty_inputs)
        )


def test_refreshed_detail_view_includes_keys_and_feedback(spark, tiny, store):
    reporting.refresh_tables(store, reporting.ReportInputs.of(tiny))
    expected = run_sql(requests_sql.REQUEST_DETAIL, tiny.data_dir)
    assert_same_rows(spark.table("vw_report_request_detail").toArrow(), expected)


def test_published_views_match_reference_sql(spark, tiny, store):
    mart_load.adopt_mart(store, tiny)
    mart_load.complete_mart(store, tiny)
    publish_to_catalog(store, "mirrored")
    requests.record_requests(store, tiny.ask_log, tiny.mart_technology)
    conversations.store_conversations(store, feedback_log=tiny.feedback_log)
    store.commit(
        append={
            "fact_ai_interaction": build_interaction_facts(
                tiny.ask_log, get_latest_scores(store.read("feedback"))
            )
        }
    )

    recorded_sql = f"SELECT * FROM ask_log SEMI JOIN ({requests_sql.RECORD_REQUESTS}) USING (request_id)"
    expected = {
        "technology_overview": reporting_sql.TECHNOLOGY_OVERVIEW,
        "interaction_summary": requests_sql.DAILY_INTERACTION_SUMMARY,
        "request_detail": with_ctes(
            requests_sql.REQUEST_DETAIL, kept=recorded_sql, ask_log="FROM kept"
        ),
        "daily_request_summary": with_ctes(
            requests_sql.DAILY_REQUEST_SUMMARY, kept=recorded_sql, ask_log="FROM kept"
        ),
    }
    for view, sql in expected.items():
        assert_same_rows(
            spark.newSession().table(f"mirrored.vw_{view}").toArrow(),
            run_sql(sql, tiny.data_dir),
        )


def test_session_table_stores_one_flat_row_per_session(spark, tiny, store):
    def read_session_files():
        return spark.read.parquet(*store.paths(conversations.SESSIONS))

    conversations.upsert_sessions(store, tiny.ask_log)
    initial_rows = rows(read_session_files())
    conversations.upsert_sessions(store, tiny.ask_log)
    assert rows(read_session_files()) == initial_rows and len(initial_rows) == len(
        {row[0] for row in initial_rows}
    ) == store.rows(conversations.SESSIONS)
    assert {dtype for _, dtype in read_session_files().dtypes} == {
        "string",
        "timestamp",
    }

    initial_paths = set(store.paths(conversations.SESSIONS))
    conversations.upsert_sessions(store, table(spark, "ask_log", {}))
    assert initial_paths < set(store.paths(conversations.SESSIONS))
    late_request = table(
        spark,
        "ask_log",
        {"session_id": initial_rows[0][0], "requested_at": at(days=-1)},
    )
    conversations.upsert_sessions(store, late_request)
    assert (
        len(initial_paths) == 8
        and len(initial_paths - set(store.paths(conversations.SESSIONS))) == 1
    )


def test_technology_explorer_and_detail_apply_filters(spark, tiny):
    technology = tiny.mart_technology.dropna().first()
    mapping = merge_layer_mapping(spark, tiny.data_dir)
    use_cases = parse_company_use_cases(tiny.workspace_files)
    filtered_explorer = technology_explorer(
        tiny.mart_technology,
        mapping,
        [technology.category_name],
        [technology.source_id],
    )
    assert set(rows(filtered_explorer, "category_name", "source_id")) == {
        (technology.category_name, technology.source_id)
    }
    full_detail, filtered_detail = (
        build_technology_detail(
            tiny.mart_technology, tiny.mart_relation, use_cases, ids
        )
        for ids in (None, [technology.technology_id])
    )
    assert rows(filtered_detail) == rows(
        full_detail.filter(col("technology_id") == technology.technology_id)
    )
