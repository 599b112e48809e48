"""Tests for published mart catalog tables: partition pruning, bucketing and atomic version switches."""

import re
from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from lorelake.errors import GateError
from lorelake.operators.grounding import build_guard_terms
from lorelake.plans import mart_load, requests
from lorelake.plans.relation_load import RELATIONS, build_new_relations, find_new_edges
from lorelake.plans.views import publish_to_catalog
from lorelake.schemas import EDGE_KEY
from lorelake.storage import catalog
from lorelake.storage.store import PartitionedWrite, TableStore
from tests.helpers import (
    DAY,
    at,
    table_from_columns,
    hit,
    get_executed_plan,
    rows,
    table,
    values,
)


@pytest.fixture
def schema(request):
    return re.sub(r"\W", "", request.node.name)[-60:].lower()


@pytest.fixture
def mart(spark, store, schema):
    store.commit(
        {
            "dim_technology": table_from_columns(
                spark, "mart_technology", technology_name=["Tessark"]
            )
        }
    )
    mart_load.migrate(store)
    publish_to_catalog(store, schema)
    return store


def make_cited_requests(spark, *days: int, question="About Tessark"):
    """Build a synthetic ask log with one cited request for each day offset."""
    records = (
        {"request_id": f"{question}{day}", "requested_at": at(days=day)} for day in days
    )
    return table(
        spark,
        "ask_log",
        *(
            record | {"question": question, "hits": [hit("C1", "T1")]}
            for record in records
        ),
    )


def record(mart, log_df):
    requests.record_requests(mart, log_df, mart.read("dim_technology"))


def count_requests_and_citations(session, schema) -> tuple:
    """Return the fact table's request and citation counts, and the bridge table's citation count."""
    fact_counts = (
        session.table(f"{schema}.vw_request_detail")
        .selectExpr("count(*)", "count_if(citation_flag)")
        .first()
    )
    return *fact_counts, sum(
        values(
            session.table(f"{schema}.vw_grounded_technology"), "grounded_request_count"
        )
    )


def iter_scan_to_join_paths(plan: str, table_name: str) -> Iterator[list[str]]:
    """Yield the plan lines from each scan of the table up to its nearest ancestor join."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for line_index, (depth, scan) in enumerate(lines):
        if re.search(rf"FileScan parquet \S+\.{table_name}\[", scan):
            path = [scan]
            for indent, line in reversed(lines[:line_index]):
                if indent < depth and "Join" not in path[-1]:
                    path, depth = [*path, line], indent
            yield path


def assert_no_shuffle_before_join(df, table_name: str) -> None:
    paths = list(iter_scan_to_join_paths(get_executed_plan(df), table_name))
    assert paths and all(
        "Bucketed: true" in path[0] and "Join" in path[-1] for path in paths
    )
    assert not [node for path in paths for node in path if "Exchange" in node]


def test_loads_add_prunable_partitions_without_changing_ddl(spark, mart, schema):
    def get_ddl():
        names = (requests.FACTS, requests.BRIDGE, "vw_daily_request_summary")
        return [
            spark.sql(f"SHOW CREATE TABLE {schema}.{name}").first() for name in names
        ]

    reader = spark.newSession()
    original_ddl = get_ddl()
    assert count_requests_and_citations(reader, schema) == (0, 0, 0)
    record(mart, make_cited_requests(spark, 0, 1))
    record(mart, make_cited_requests(spark, 1, 2, question="Tessark again"))
    assert get_ddl() == original_ddl and count_requests_and_citations(
        reader, schema
    ) == (4, 4, 4)
    table_types = {
        entry.name: entry.tableType for entry in reader.catalog.listTables(schema)
    }
    assert all(table_types[name] == "EXTERNAL" for name in mart.tables)
    assert spark.sql(f"SHOW PARTITIONS {schema}.{requests.BRIDGE}").count() == 4

    for name in (requests.BRIDGE, "vw_daily_request_summary"):
        day_df = reader.table(f"{schema}.{name}").filter(
            col("request_date") == DAY + timedelta(2)
        )
        assert day_df.count() == 1 and [
            path.split("/")[-2] for path in day_df.inputFiles()
        ] == ["partition=2025-03-03"]


@pytest.mark.parametrize(
    "owner, step, shown",
    [(catalog, "switch_to", 3), (catalog.ExternalTable, "drop", 2)],
)
def test_views_stay_consistent_when_reconciliation_fails(
    spark, mart, schema, monkeypatch, owner, step, shown
):
    log_df = make_cited_requests(spark, 0, 1).union(
        make_cited_requests(spark, 1, question="Best soup?")
    )
    record(mart, log_df)
    guard_inputs = table(spark, "knowledge_chunks"), build_guard_terms(
        mart.read("dim_technology"), table(spark, "technology_alias")
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(owner, step, lambda *_: 1 / 0)
        requests.reconcile_out_of_domain(mart, log_df, *guard_inputs)
    assert count_requests_and_citations(spark.newSession(), schema) == (3, shown, shown)

    record(TableStore(spark, mart.root), make_cited_requests(spark, 5))
    assert (
        count_requests_and_citations(spark.newSession(), schema) == (4, 3, 3)
        and spark.table(f"{schema}.{requests.FACTS}").count() == 4
    )


def test_catalog_table_supports_schema_evolution_and_null_partitions(
    spark, mart, schema
):
    for columns in (
        ["nullif(id, 0) AS day", "id"],
        ["nullif(id, 0) AS day", "id", "'x' AS more"],
    ):
        mart.commit(
            {"things": PartitionedWrite(spark.range(2).selectExpr(*columns), "day")}
        )
        assert rows(
            spark.table(f"{schema}.things"), *mart.schema("things").names
        ) == rows(mart.read("things"))


def test_store_rejects_tables_and_schemas_it_does_not_own(
    spark, mart, schema, tmp_path
):
    spark.range(3).write.saveAsTable(f"{schema}.theirs")
    with pytest.raises(GateError, match="isn't this store's"):
        mart.commit({"theirs": spark.range(1)})
    with pytest.raises(GateError, match="another store"):
        TableStore(spark, str(tmp_path / "other")).show_in_catalog(schema)
    assert spark.table(f"{schema}.theirs").count() == 3


def test_bucketed_mart_is_not_shuffled_by_joins_or_loads(
    spark, tiny, store, schema, as_if_large
):
    mart_load.adopt_mart(store, tiny)
    mart_load.complete_mart(store, tiny)
    publish_to_catalog(store, schema)
    expected = rows(spark.table(f"{schema}.vw_technology_overview"))
    mart_load.cluster_mart(store, schema, 16)
    version = store.version
    overview_df = spark.table(f"{schema}.vw_technology_overview")
    mart_load.cluster_mart(store, schema, 16)
    assert_no_shuffle_before_join(overview_df, "dim_technology")
    assert rows(overview_df) == expected and store.version == version

    existing_edges_df = tiny.mart_relation.select(*EDGE_KEY).distinct()
    edges_df = existing_edges_df.union(
        existing_edges_df.withColumn("source_id", lit("another")).distinct()
    )
    store.commit(append={RELATIONS: build_new_relations(store, edges_df)})
    assert (
        store.rows(RELATIONS)
        == tiny.mart_relation.count() + edges_df.count() - existing_edges_df.count()
    )
    assert_no_shuffle_before_join(find_new_edges(store, edges_df), RELATIONS)
    assert find_new_edges(TableStore(spark, store.root), edges_df).isEmpty()


def test_co_bucketed_bridge_and_dimension_join_without_shuffle(
    spark, mart, schema, as_if_large
):
    mart_load.cluster_mart(
        mart,
        schema,
        4,
        dict.fromkeys(("dim_technology", requests.BRIDGE), ["technology_key"]),
    )
    record(mart, make_cited_requests(spark, 0, 1))
    for name in ("dim_technology", requests.BRIDGE):
        assert_no_shuffle_before_join(
            spark.table(f"{schema}.vw_grounded_technology"), name
        )
    assert count_requests_and_citations(spark, schema) == (2, 2, 2)
