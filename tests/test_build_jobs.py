"""Tests for the documents-to-mart jobs: outputs, input validation and rerun behavior."""

import csv
import hashlib
import itertools
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lorelake.errors import GateError
from lorelake.plans import landing, mart_load
from lorelake.plans.build import Zones, build
from lorelake.plans.ingest import backfill, ingest
from lorelake.plans.relation_load import RELATIONS, repair_relations
from lorelake.plans.views import publish_to_catalog
from lorelake.schemas import ENTITY_SCHEMAS, MART
from lorelake.sources.bronze import read_bronze
from lorelake.sources.workspace import KNOWLEDGE_PATH
from lorelake.storage.scratch import materialize
from lorelake.storage.store import PartitionedWrite, TableStore
from tests.helpers import (
    DAY,
    TABLE_HEADER,
    table_from_columns,
    files,
    rows,
    settings,
    table,
    values,
)

DOCUMENT = TABLE_HEADER + "| Retail | Qel<br>Ozo | Qel → Ozo<br>Qel | |"
CATEGORY_HEADER = ",".join(ENTITY_SCHEMAS["category"].names)
NEXT_DAY = date(2025, 3, 2)


def write_source_files(
    source_dir: Path,
    *categories: str,
    header: str = CATEGORY_HEADER,
    line_end: str = "\n",
) -> str:
    source_dir.mkdir(parents=True, exist_ok=True)
    lines = [
        header,
        *(f"X1,S1,1,1,,{category},unresolved" for category in categories),
        "",
    ]
    (source_dir / "category.csv").write_bytes(line_end.join(lines).encode())
    return str(source_dir)


def test_landing_writes_schema_headers_and_checksum_manifest(spark, tmp_path):
    sources = files(spark, KNOWLEDGE_PATH, DOCUMENT, "no table here")
    manifest = landing.extract_to_landing(
        sources, str(tmp_path / "landing"), str(tmp_path / "manifest")
    )
    assert rows(manifest.read("sources"), "source_id", "status") == [
        ("S1", "ok"),
        ("S2", "no_table"),
    ]
    outputs = rows(manifest.read("outputs"), "entity", "entity_rows", "path", "sha256")
    assert {entity: count for entity, count, *_ in outputs} == dict.fromkeys(
        ENTITY_SCHEMAS, 1
    ) | {
        "technology": 2,
        "relation": 2,
    }
    for entity, _, path, digest in outputs:
        content = Path(path.removeprefix("file:")).read_bytes()
        assert hashlib.sha256(content).hexdigest() == digest
        assert content.decode().splitlines()[0] == ",".join(
            ENTITY_SCHEMAS[entity].names
        )


def test_landing_rejects_empty_or_modified_sources(spark, tmp_path, monkeypatch):
    landing_dir = str(tmp_path / "landing")
    manifest_dir = str(tmp_path / "manifest")
    with pytest.raises(GateError, match="no technology"):
        landing.extract_to_landing(
            files(spark, KNOWLEDGE_PATH, TABLE_HEADER), landing_dir, manifest_dir
        )

    stale_tables = landing.knowledge_tables(
        files(spark, KNOWLEDGE_PATH, DOCUMENT + "\n")
    )
    monkeypatch.setattr(landing, "knowledge_tables", lambda _: stale_tables)
    with pytest.raises(GateError, match="changed"):
        landing.extract_to_landing(
            files(spark, KNOWLEDGE_PATH, DOCUMENT), landing_dir, manifest_dir
        )
    assert not TableStore(spark, landing_dir).tables


def test_reingest_overwrites_only_matching_date_partition(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    source_dirs = (tmp_path / str(n) for n in itertools.count())

    def ingest_and_read(day, *categories):
        ingest(
            spark,
            write_source_files(next(source_dirs), *categories),
            bronze_dir,
            day,
            ["category"],
        )
        return rows(
            read_bronze(spark, bronze_dir, "category"), "ingest_date", "category_raw"
        )

    assert ingest_and_read(DAY, "a", "a") == [(DAY, "a"), (DAY, "a")]
    assert ingest_and_read(NEXT_DAY, "b") == [(DAY, "a"), (DAY, "a"), (NEXT_DAY, "b")]
    assert ingest_and_read(DAY, "c") == [(DAY, "c"), (NEXT_DAY, "b")]
    assert ingest_and_read(NEXT_DAY) == [(DAY, "c")]


def test_ingest_handles_bom_and_crlf_and_quotes_all_fields(spark, tmp_path):
    source_dir = write_source_files(
        tmp_path / "in",
        '" a,""b""\r\n\\ "',
        header="\ufeff" + CATEGORY_HEADER,
        line_end="\r\n",
    )
    manifest_df = ingest(spark, source_dir, str(tmp_path / "bronze"), DAY, ["category"])
    assert values(manifest_df, "size_bytes") == [
        (tmp_path / "in" / "category.csv").stat().st_size
    ]
    (output_file,) = (tmp_path / "bronze/category/2025/03/01").rglob("*.csv")
    assert output_file.read_bytes().endswith(
        b'"X1","S1","1","1",""," a,""b""\r\n\\ ","unresolved"\n'
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_preserves_short_strings_with_special_characters(
    spark, tmp_path, line_end
):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(' ,"\\\r\n#가', repeat=size)
    ]
    records = [(text,) * len(ENTITY_SCHEMAS["category"]) for text in texts]
    with open(tmp_path / "category.csv", "w", encoding="utf-8", newline="") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [ENTITY_SCHEMAS["category"].names, *records]
        )
    ingest(spark, str(tmp_path), str(tmp_path / "bronze"), DAY, ["category"])
    assert rows(
        read_bronze(spark, str(tmp_path / "bronze"), "category").drop("ingest_date")
    ) == sorted(records)


def test_ingest_handles_mixed_line_endings(spark, tmp_path):
    endings = {
        "plain\r\n": "plain",
        '"quoted"\r\n': "quoted",
        '"own\r"\n': "own\r",
        '"both\r"\r\n': "both\r",
    }
    endings |= {"space \r\n\r\n": "space ", "\r\n": None, "last": "last"}
    records = "".join(f"X{n},S1,1,1,,c,{ending}" for n, ending in enumerate(endings))
    (tmp_path / "category.csv").write_bytes(f"{CATEGORY_HEADER}\n{records}".encode())
    ingest(spark, str(tmp_path), str(tmp_path / "bronze"), DAY, ["category"])
    actual = rows(
        read_bronze(spark, str(tmp_path / "bronze"), "category"),
        "extract_record_id",
        "resolution_status",
    )
    assert [status for _, status in actual] == list(endings.values())


def test_quoted_line_ending_is_preserved_when_file_partitioning_changes_between_passes(
    spark, tmp_path, monkeypatch
):
    def materialize_and_change_file_partitioning(df):
        materialized_df = materialize(df)
        spark.conf.set("spark.sql.files.openCostInBytes", "1g")
        return materialized_df

    (source_dir := tmp_path / "category").mkdir()
    for n in range(20):
        (source_dir / f"{n}.csv").write_bytes(
            f'{CATEGORY_HEADER}\nX1,S1,1,1,,c,p\r\nX2,S1,1,1,,c,"q\r"\n'.encode()
        )
    monkeypatch.setattr(
        "lorelake.plans.ingest.materialize", materialize_and_change_file_partitioning
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        ingest(spark, str(tmp_path), str(tmp_path / "bronze"), DAY, ["category"])
    bronze_df = read_bronze(spark, str(tmp_path / "bronze"), "category")
    assert values(bronze_df, "resolution_status") == ["p"] * 20 + ["q\r"] * 20


def test_ingest_rejects_missing_files_and_schema_mismatches(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    with pytest.raises(GateError, match="technology"):
        ingest(
            spark,
            write_source_files(tmp_path / "a", "x"),
            str(bronze_dir),
            DAY,
            ["category", "technology"],
        )
    reordered_dir = write_source_files(
        tmp_path / "b", "x", header=",".join(reversed(ENTITY_SCHEMAS["category"].names))
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest(spark, reordered_dir, str(bronze_dir), DAY, ["category"])
    with pytest.raises(Exception, match="too few or too many fields"):
        ingest(
            spark,
            write_source_files(tmp_path / "c", "x,y"),
            str(bronze_dir),
            DAY,
            ["category"],
        )
    assert not (bronze_dir / "category").exists()


def test_reads_backfilled_and_externally_written_partitions(spark, tmp_path):
    write_source_files(tmp_path / "bronze/category/2025/02/28", "foreign")
    write_source_files(tmp_path / "bronze/category/2025/03/01", "foreign, replaced")
    for day in (DAY, NEXT_DAY):
        write_source_files(tmp_path / "in" / "category" / str(day), f"day {day.day}")
    backfill(spark, str(tmp_path / "in"), str(tmp_path / "bronze"), ["category"])
    assert values(
        read_bronze(spark, str(tmp_path / "bronze"), "category"), "category_raw"
    ) == [
        "day 1",
        "day 2",
        "foreign",
    ]
    assert (
        read_bronze(spark, str(tmp_path / "bronze"), "category", since=NEXT_DAY).count()
        == 1
    )


def test_zones_rejects_blank_location():
    with pytest.raises(ValueError, match="gold"):
        Zones("bronze", "silver", " ", "chunks")


def test_latest_only_build_uses_latest_ingest_and_records_metrics(
    spark, tiny, tmp_path
):
    bronze_df = table_from_columns(
        spark,
        "bronze_technology",
        technology_raw=["Old", "New"],
        ingest_date=[DAY, NEXT_DAY],
    )
    bronze_df.write.parquet(str(tmp_path / "bronze_technology.parquet"))
    table(spark, "bronze_relation").write.parquet(
        str(tmp_path / "bronze_relation.parquet")
    )
    zones = Zones(
        str(tmp_path), *(str(tmp_path / zone) for zone in ("silver", "gold", "rag"))
    )
    stores = build(
        spark, zones, tiny.technology_alias, tiny.layer_rules, latest_only=True
    )
    assert values(stores["rag"].read("knowledge_chunks"), "technology") == [["New"]]
    metrics = TableStore(spark, f"{zones.gold}/_runs").read("run_metrics").first()
    assert metrics.input_spread.rows == metrics.row_counts["gold/dim_technology"] == 1


def test_pipeline_resumes_from_bronze_and_rerun_preserves_surrogate_keys(
    spark, tiny, tmp_path, monkeypatch
):
    def run_pipeline(document):
        sources = files(spark, KNOWLEDGE_PATH, document)
        return mart_load.documents_to_mart(
            sources, tiny.technology_alias, tiny.layer_rules, str(tmp_path), DAY
        )

    with monkeypatch.context() as patch:
        patch.setattr(mart_load, "build", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_pipeline(DOCUMENT)
    mart = run_pipeline("would fail if it were extracted")
    overview_columns = ("technology_id", "technology_name", "outgoing_relation_count")
    assert rows(spark.table("vw_technology_overview"), *overview_columns) == [
        ("T0001", "Ozo", 0),
        ("T0002", "Qel", 1),
    ]
    assert rows(spark.table("vw_category_summary")) == [("CAT0001", "Retail", 2)]
    unresolved_companies_df = TableStore(spark, str(tmp_path / "silver")).read(
        "company_unresolved"
    )
    assert values(unresolved_companies_df, "resolution_status") == [
        "no_dedicated_company_field"
    ]

    mart_load.migrate(mart)
    mart = run_pipeline(DOCUMENT + "\n| Retail | Abc | | |")
    dimension_rows = rows(
        mart.read("dim_technology"),
        "technology_key",
        "technology_name",
        "technology_id",
    )
    assert dimension_rows == [
        (1, "Ozo", "T0002"),
        (2, "Qel", "T0003"),
        (3, "Abc", "T0001"),
    ]
    assert mart.rows(RELATIONS) == 1


def test_migration_adds_missing_tables_and_keys_idempotently(spark, store):
    store.commit(
        {
            "dim_technology": table(spark, "mart_technology", {}, {}).drop(
                "technology_key"
            )
        }
    )
    mart_load.migrate(store)
    migrated_tables = store.tables
    mart_load.migrate(store)
    assert store.tables == migrated_tables and values(
        store.read("dim_technology"), "technology_key"
    ) == [1, 2]
    assert store.read("fact_ai_request").schema == MART["fact_ai_request"]
    assert (
        spark.table("vw_daily_request_summary").isEmpty()
        and spark.table("vw_grounded_technology").isEmpty()
    )


def test_catalog_reflects_later_commits_from_any_writer(spark, store):
    store.commit({"numbers": spark.range(0)})
    publish_to_catalog(store, "shared")
    version = store.version
    assert (
        publish_to_catalog(store, "shared") == ["vw_interaction_summary"]
        and store.version == version
    )
    for n in range(2):
        TableStore(spark, store.root).commit(
            append={
                "numbers": PartitionedWrite(spark.range(3 * n, 3 * n + 3), "id % 2")
            }
        )
        assert values(spark.newSession().table("shared.numbers"), "id") == list(
            range(3 * n + 3)
        )


def test_strict_load_writes_nothing_when_value_is_too_long(spark, tiny, tmp_path):
    sources = files(
        spark, KNOWLEDGE_PATH, TABLE_HEADER + f"| Retail | Qel{'😀' * 127} | | |"
    )
    with pytest.raises(GateError, match="technology_name.*too_long.*257"):
        mart_load.documents_to_mart(
            sources,
            tiny.technology_alias,
            tiny.layer_rules,
            str(tmp_path),
            DAY,
            strict=True,
        )
    assert not TableStore(spark, str(tmp_path / "mart")).tables


@pytest.mark.parametrize("ids", [["T1", "T1"], ["T1", None]])
def test_migration_aborts_on_duplicate_or_null_business_key(spark, store, ids):
    store.commit(
        {
            "dim_technology": table_from_columns(
                spark, "mart_technology", technology_id=ids
            ).drop("technology_key")
        }
    )
    with pytest.raises(GateError, match="technology_id is no key"):
        mart_load.migrate(store)
    assert store.version == 1


def test_relation_repair_inserts_each_valid_edge_once(spark, store, tmp_path):
    technologies_df = table_from_columns(
        spark, "mart_technology", technology_name=["Zephrel Qel", "Ozo"]
    )
    orphan = {
        "relation_key": 7,
        "source_technology_id": "T9",
        "target_technology_id": "T9",
    }
    store.commit({RELATIONS: table(spark, "mart_relation", orphan)})
    flows_df = table_from_columns(
        spark,
        "bronze_relation",
        flow_fragment_raw=["qel 연동 → Ozo", "Ozo → Qel"],
        source_id=["S1", None],
    )

    def run_repair(fragments_df):
        return repair_relations(
            store,
            fragments_df,
            technologies_df,
            table(spark, "technology_alias"),
            str(tmp_path / "work"),
        )

    report = run_repair(flows_df)
    assert [
        report[key]
        for key in ("rows_before", "rows_inserted", "relation_rows", "relation_orphans")
    ] == [1, 1, 2, 1]
    quarantined_df = TableStore(spark, str(tmp_path / "work")).read("quarantined_edges")
    assert values(quarantined_df, "broken_rules") == [["blank_source_id"]]
    assert run_repair(flows_df)["rows_inserted"] == 0
    with pytest.raises(GateError, match="no flow"):
        run_repair(flows_df.filter(col("source_id").isNull()))
    with pytest.raises(GateError, match="flow_fragment_raw"):
        run_repair(flows_df.drop("flow_fragment_raw"))
    assert rows(store.read(RELATIONS), "relation_key", "source_technology_id") == [
        (7, "T9"),
        (8, "T1"),
    ]
