"""Tests for streaming propagation of corrections and retractions. All questions and deliveries are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, day, substring_index

from lorelake.operators import gold, silver
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.increments import signed
from lorelake.operators.text_index import TextIndex
from lorelake.plans import live_report, mart_load, reporting
from lorelake.plans.ingest import ingest
from lorelake.plans.requests import (
    BRIDGE,
    FACTS,
    reconcile_out_of_domain,
    record_requests,
)
from lorelake.queries.requests_sql import LIVE_REQUEST_REPORT
from lorelake.sources.bronze import (
    filter_latest_delivery,
    read_bronze,
    stream_deliveries,
)
from lorelake.storage.store import PartitionedWrite, TableStore
from lorelake.storage.upkeep import compact
from lorelake.streaming import bronze, requests
from lorelake.streaming.changes import ChangeSet
from lorelake.streaming.gold import (
    SILVER_CLAIMS_TABLE,
    gold_refresh_stream,
    read_summary,
)
from lorelake.streaming.runner import stream_table
from tests.helpers import DAY, table_from_columns, hit, recorded_plans, rows, table
from tests.oracle import assert_same_rows, run_sql


def test_change_set_contains_inserted_and_deleted_rows(spark, store):
    store.commit({"a": PartitionedWrite(spark.range(4), "id % 2")})
    store.commit(
        append={
            "a": PartitionedWrite(
                spark.range(3, 6, 2), "id % 2", store.folders("a", ["1"])
            )
        }
    )
    compact(store, ["a"])
    assert rows(ChangeSet(store.at(0), store.at(1)).rows("a")) == [
        (n, 1) for n in range(4)
    ]
    assert rows(ChangeSet(store.at(1), store.at(3)).rows("a")) == [(1, -1), (5, 1)]
    assert rows(ChangeSet(store.at(2), store.at(3)).rows("a")) == []
    assert ChangeSet(store.at(1), store.at(2)).partitions("a") == {"1"}


def test_live_report_reflects_loads_and_correction_without_new_requests(
    spark, tiny, store, tmp_path, monkeypatch
):
    def refresh_report() -> TableStore:
        report = TableStore(spark, str(tmp_path / "report"))
        requests.mart_report_stream(
            report, TableStore(spark, store.root)
        ).awaitTermination()
        live_report.verify_report(report, store)
        return report

    monkeypatch.setattr(live_report, "KEYS_PER_PART", 40)
    mart_load.adopt_mart(store, tiny)
    assert rows(refresh_report().read(live_report.REPORT)) == [("all", "", 0, 0, 0, 0)]
    record_requests(
        store, tiny.ask_log.filter("logged_at >= '2025-04-01'"), tiny.mart_technology
    )
    initial_parts = refresh_report().folders(reporting.DETAIL_FILE)
    record_requests(store, tiny.ask_log, tiny.mart_technology)
    assert len(initial_parts) > 2 and set(initial_parts[:-1]) < set(
        refresh_report().folders(reporting.DETAIL_FILE)
    )

    terms = build_guard_terms(tiny.mart_technology, tiny.technology_alias)
    assert (
        reconcile_out_of_domain(store, tiny.ask_log, tiny.knowledge_chunks, terms)[
            "facts_updated"
        ]
        > 0
    )
    report = refresh_report()
    assert_same_rows(
        report.read(live_report.REPORT).toArrow(),
        run_sql(LIVE_REQUEST_REPORT, tiny.data_dir),
    )

    exported = reporting.export_snapshot(
        str(tmp_path / "export"), reporting.ReportInputs.of_mart(store, tiny)
    )
    metrics = ("AIRequests", "SuccessfulRequests", "CitationRequests")
    assert rows(report.read(reporting.SUMMARY_FILE), *metrics) == rows(
        exported.read(reporting.SUMMARY_FILE), *metrics
    )
    columns_to_compare = (
        "file_name",
        "record_number",
        substring_index("record_text", ",", 6),
    )
    file_filter = col("file_name").isin(reporting.DETAIL_FILE, reporting.GROUNDED_FILE)
    live, batch = (
        rows(
            reporting.read_snapshot_records(snapshot).filter(file_filter),
            *columns_to_compare,
        )
        for snapshot in (report, exported)
    )
    assert live == batch


def test_stream_recovers_from_failure_between_recording_and_reconciliation(
    spark, store, tmp_path, monkeypatch
):
    technologies = table_from_columns(
        spark, "mart_technology", technology_name=["Tessark"]
    )
    store.commit({"dim_technology": technologies})
    guard_args = TextIndex.of(table(spark, "knowledge_chunks")), build_guard_terms(
        technologies, table(spark, "technology_alias")
    )
    log = table_from_columns(
        spark, "ask_log", question=["Tessark?", "Soup?"], hits=[[hit("C1", "T1")]] * 2
    )
    log.write.parquet(input_dir := str(tmp_path / "inbox"))

    def run_stream():
        requests.guarded_request_stream(
            store, stream_table(spark, "ask_log", input_dir), *guard_args
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(requests, "reconcile_out_of_domain", lambda *_: 1 / 0)
        run_stream()
    assert store.rows(BRIDGE) == 2
    run_stream()
    assert rows(store.read(FACTS), "request_id", "citation_flag") == [
        ("r1", True),
        ("r2", False),
    ]
    assert store.rows(BRIDGE) == 1


@pytest.fixture
def zone(tmp_path):
    return str(tmp_path / "bronze")


@pytest.fixture
def deliver(spark, tmp_path, zone):
    """Return a function that ingests one day's delivery from (source, category, technology) tuples."""

    def ingest_claims(day_offset: int, *claims: tuple):
        records = (
            dict(zip(("source_id", "category_raw", "technology_raw"), claim))
            for claim in claims
        )
        landing = TableStore(spark, str(tmp_path / "landing"), "csv")
        landing.commit(
            {
                "technology": table(spark, "bronze_technology", *records)
                .drop("ingest_date")
                .coalesce(2)
            }
        )
        ingest(spark, landing.root, zone, DAY + timedelta(day_offset), ["technology"])

    return ingest_claims


def test_claims_match_bronze_after_delivery_is_replaced_or_emptied(
    spark, store, zone, deliver
):
    def refresh_claims(files_per_batch=1000) -> list[tuple]:
        bronze.claim_stream(
            store, stream_deliveries(spark, zone, "technology", files_per_batch)
        ).awaitTermination()
        expected = silver.aggregate_claim_observations(
            signed([silver.daily_sightings(read_bronze(spark, zone, "technology"))], [])
        )
        assert rows(bronze.read_claims(store)) == rows(expected.drop("dates"))
        return rows(
            bronze.read_claims(store),
            "name_key",
            day("first_ingest_date"),
            "delivered_rows",
        )

    deliver(0, ("S1", None, "Qel"), ("S1", None, "Ozo"))
    deliver(1, ("S1", None, "QEL"))
    assert refresh_claims() == [("ozo", 1, 1), ("qel", 1, 2)]
    deliver(0, ("S1", None, "Vex"), ("S1", None, "Vex"))
    assert refresh_claims(files_per_batch=1) == [("qel", 2, 1), ("vex", 1, 2)]
    deliver(1)
    assert refresh_claims() == [("vex", 1, 2)]


def test_silver_and_gold_match_full_build_after_each_delivery(
    spark, store, zone, deliver
):
    aliases = table_from_columns(
        spark, "technology_alias", alias_text=["oz"], canonical_name=["Ozo"]
    )
    rng = random.Random(5)

    def generate_claims(*sources):
        return [
            (
                source,
                rng.choice(["A", "B", " ", None]),
                rng.choice(["Qel", "oz", "Ozo"]),
            )
            for source in sources * 3
        ]

    def refresh_and_verify() -> int:
        before = store.at(store.version)
        gold_refresh_stream(
            store, stream_deliveries(spark, zone, "technology"), aliases
        ).awaitTermination()
        expected = silver.resolve_claims(
            filter_latest_delivery(read_bronze(spark, zone, "technology")), aliases
        )
        assert rows(store.read(SILVER_CLAIMS_TABLE.name)) == rows(expected)
        assert rows(read_summary(store)) == rows(gold.category_summary(expected))
        return len(store.folders(SILVER_CLAIMS_TABLE.name, since=before.version))

    deliver(5, ("S1", "Pending", "Faulty"))
    deliver(5, *generate_claims("S1", "S2", None), ("S9", "Only here", "Vex"))
    assert refresh_and_verify()
    deliver(2, *generate_claims("S1", None))
    assert not refresh_and_verify()
    deliver(3, *generate_claims("SRC001"))
    deliver(5, *generate_claims("S2"))
    assert refresh_and_verify()
    assert {
        source for (source,) in rows(store.read(SILVER_CLAIMS_TABLE.name), "source_id")
    } == {"S1", "S2", "SRC001"}


def test_observations_are_partitioned_by_date_without_shuffle_and_duplicates_are_retracted(
    spark, store, zone, deliver
):
    def refresh_claims() -> list[tuple]:
        bronze.claim_stream(
            store, stream_deliveries(spark, zone, "technology")
        ).awaitTermination()
        return rows(bronze.read_claims(store), "name_key", "delivered_rows")

    deliver(
        0,
        ("S1", None, "Qel"),
        ("S1", None, "QEL"),
        ("S1", None, "Qel"),
        ("S1", None, "Ozo"),
    )
    with recorded_plans() as plans:
        assert refresh_claims() == [("ozo", 1), ("qel", 3)]
    (date_partition_plan,) = (
        plan for plan in plans if "coalesce(cast(ingest_date" in plan
    )
    assert "Exchange" not in date_partition_plan
    deliver(0, ("S1", None, "Qel"))
    assert refresh_claims() == [("qel", 1)]
