"""Check that the reporting pipeline runs expensive steps once and avoids large sorts. All requests are synthetic."""

from pyspark.sql.functions import lit, udf

from lorelake.operators import sizing
from lorelake.operators.flows import build_flow_dictionary, mine_flows
from lorelake.operators.gold import as_flow_facts
from lorelake.operators.grounding import build_guard_terms
from lorelake.operators.joins import lookup_join
from lorelake.plans import reporting, requests
from lorelake.plans.relation_load import validate_edges
from lorelake.storage.manifest import write_manifest
from lorelake.storage.store import TableStore
from tests.helpers import (
    table_from_columns,
    hit,
    get_executed_plan,
    recorded_plans,
    rows,
    table,
    values,
)


def test_edge_validation_evaluates_input_once(spark, as_if_large):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_target_id(number):
        udf_calls.add(1)
        return f"T{number}"

    raw_edges = spark.range(1, 4).select(lit("T1"), make_target_id("id"), lit("S1"))
    edges = as_flow_facts(
        raw_edges.toDF(
            "source_technology_id", "target_technology_id", "source_id"
        ).distinct()
    )
    valid, rejected = validate_edges(edges, table(spark, "mart_technology", {}, {}))
    assert values(valid, "target_technology_id") == ["T2"]
    assert values(rejected, "broken_rules") == [["self_edge"], ["unknown_target"]]
    assert udf_calls.value == 3


def test_edges_and_unresolved_flows_share_one_pass_over_stages(spark):
    technologies = table_from_columns(
        spark, "mart_technology", technology_name=["Tessark", "Zephrel"]
    )
    flows = table_from_columns(
        spark,
        "bronze_relation",
        flow_fragment_raw=["Tessark → Zephrel", "Tessark → soup"],
    )
    mined = mine_flows(
        flows, build_flow_dictionary(technologies, table(spark, "technology_alias"))
    )
    with recorded_plans() as plans:
        edges = mined.edges()
        unresolved = mined.unresolved()
    assert (
        sum(
            "sha2" in plan
            for plan in (
                *plans,
                get_executed_plan(edges),
                get_executed_plan(unresolved),
            )
        )
        == 1
    )
    assert rows(edges, "source_technology_id", "target_technology_id") == [("T1", "T2")]
    assert values(unresolved, "extract_record_id") == ["X2"]


def test_lookup_join_uses_sort_merge_only_if_dimension_is_too_large_to_hash(
    spark, as_if_large, monkeypatch
):
    dimension = spark.range(200_000).selectExpr("id", "id * 2 AS twice")
    skewed = spark.range(1_000).selectExpr("if(id < 900, 7, id * 210) AS id")
    hash_joined = lookup_join(skewed, dimension, "id")
    assert "ShuffledHashJoin" in get_executed_plan(hash_joined)
    monkeypatch.setattr(sizing, "_HASHED_BYTES_PER_TASK", 1_000)
    merge_joined = lookup_join(skewed, dimension, "id")
    assert "SortMergeJoin" in get_executed_plan(merge_joined)
    assert (
        rows(hash_joined)
        == rows(merge_joined)
        == [(key, key * 2 if key < 200_000 else None) for key in values(skewed, "id")]
    )


def test_correction_rewrites_fact_and_bridge_without_shuffle(spark, store, monkeypatch):
    monkeypatch.setattr(sizing, "_SMALL_FILE_BYTES", 0)
    technologies = table_from_columns(
        spark, "mart_technology", technology_name=["Tessark"]
    )
    terms = build_guard_terms(technologies, table(spark, "technology_alias"))
    log = table_from_columns(
        spark, "ask_log", question=["Tessark?", "Cake?"], hits=[[hit("C1", "T1")]] * 2
    )
    requests.record_requests(store, log, technologies)
    with recorded_plans() as plans:
        requests.reconcile_out_of_domain(
            store,
            log,
            table_from_columns(spark, "knowledge_chunks", content=["soup"]),
            terms,
        )
    rewrite_plans = [plan for plan in plans if " AS partition#" in plan]
    assert len(rewrite_plans) == 2 and not any(
        "hashpartitioning" in plan for plan in rewrite_plans
    )
    assert rows(store.read(requests.FACTS), "request_key", "citation_flag") == [
        (1, True),
        (2, False),
    ]
    assert values(store.read(requests.BRIDGE), "request_key") == [1]


def test_records_are_numbered_across_part_files_without_global_sort(spark, tmp_path):
    snapshot = TableStore(spark, str(tmp_path / "snapshot"), "csv")
    snapshot.commit(
        {
            "A.csv": spark.range(1, 31, 1, 12),
            "B.csv": spark.range(1, 3),
            "C.csv": spark.range(0),
        }
    )
    write_manifest(snapshot)
    with recorded_plans() as plans:
        records = reporting.read_snapshot_records(snapshot)
    assert not any(
        "rangepartitioning" in plan for plan in (*plans, get_executed_plan(records))
    )
    assert rows(records) == [
        (name, n, str(n))
        for name, end in (("A.csv", 31), ("B.csv", 3))
        for n in range(1, end)
    ]
