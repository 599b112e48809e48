"""Tests for merging companies and new builds into an existing mart. All companies are synthetic."""

from lorelake.operators.companies import build_company_dimension
from lorelake.plans import build_merge, companies
from lorelake.plans.relation_load import RELATIONS
from lorelake.plans.views import create_views
from lorelake.sources.csv_documents import parse_company_use_cases
from lorelake.sources.workspace import KNOWLEDGE_PATH, USE_CASES_PATH
from lorelake.storage.store import TableStore
from tests.helpers import TABLE_HEADER, table_from_columns, files, rows, table, values


def resolve(
    spark, path, use_cases_csv: str, markdown_rows: str, technology_names: list[str]
) -> TableStore:
    workspace = files(spark, USE_CASES_PATH, use_cases_csv).union(
        files(spark, KNOWLEDGE_PATH, TABLE_HEADER + markdown_rows)
    )
    resolved = TableStore(spark, str(path))
    technologies = table_from_columns(
        spark, "mart_technology", technology_name=technology_names
    )
    companies.resolve_companies(
        resolved, workspace, technologies, table(spark, "technology_alias")
    )
    return resolved


def test_company_name_variants_share_an_id(spark):
    use_cases_csv = (
        'company,industry\nCo. Ltd.,\n"Acme Steel Co., Ltd.",Metal\nÉco,\nInc Corpse,\n'
        + "ACME steel,\n" * 2
    )
    assert rows(
        build_company_dimension(
            parse_company_use_cases(files(spark, USE_CASES_PATH, use_cases_csv))
        )
    ) == [
        ("COM0001", "acme steel", "ACME steel", "Metal"),
        ("COM0002", "inc corpse", "Inc Corpse", None),
        ("COM0003", "éco", "Éco", None),
    ]


def test_mentions_match_whole_words_and_skip_ambiguous_matches(spark, tmp_path):
    technology_names = [
        "Qel",
        "Qel Hub",
        "Visual C#",
        "Visual C++",
        "Vex-Box",
        "Vex Box",
        "Box",
        "Bolt",
        "North Qel",
    ]
    markdown_rows = (
        "|Retail (QX)|Qel Hub (at Bolt-North Inc.)|Thunderbolt|Visual C++ at Bolt|\n"
    )
    markdown_rows += "|가온|Idle Vex Box|||\n|x|Bolt North Qel|||"
    resolved = resolve(
        spark,
        tmp_path,
        "company\nBolt\nBolt North Ltd\nQX\n가온\nIdle",
        markdown_rows,
        technology_names,
    )
    company_dim = resolved.read(companies.COMPANIES)
    usage = resolved.read(companies.USES).join(company_dim, "company_id")
    assert rows(usage, "company_key", "technology_id", "evidence_type") == [
        ("bolt", "T4", "INDIRECT"),
        *[("bolt north", "T1", "DIRECT"), ("bolt north", "T2", "DIRECT")],
        *[("qx", "T2", "DIRECT"), ("qx", "T4", "INDIRECT")],
    ]
    assert values(
        resolved.read(companies.IDLE_MENTIONS).join(company_dim, "company_id"),
        "company_key",
    ) == ["idle", "가온"]


def test_company_load_deduplicates_name_variants_and_is_idempotent(
    spark, store, tmp_path
):
    use_cases_csv = "company,technology_id,evidence_type\nAcme,T1,direct\nACME Inc.,T1,DIRECT\nLtd,T1,\nBolt,T9,\n"
    resolved = resolve(
        spark, tmp_path / "resolved", use_cases_csv, "|x|||Qel at acme|", ["Qel"]
    )
    technologies = table_from_columns(spark, "mart_technology", technology_name=["Qel"])
    store.commit(
        {"dim_technology": technologies, RELATIONS: table(spark, "mart_relation")}
    )
    for _ in range(2):
        companies.load_companies(store, resolved)
        assert store.version == 2
    assert rows(companies.summarize_company_usage(store)) == [
        ("COM0001", "ACME Inc.", None, "T1", 2, 1, 1),
        ("COM0002", "Bolt", None, None, 0, 0, 0),
    ]
    rejected = rows(store.read(companies.REFUSED_RECORDS), "company_name", "reason")
    assert rejected == [("Bolt", "unknown_technology"), ("Ltd", "empty_company_key")]
    create_views(store)
    assert values(spark.table("vw_technology_overview"), "company_count") == [1]


def test_build_merge_maps_to_mart_ids_and_is_idempotent(spark, store):
    def make_edges(*triples):
        columns = ("source_technology_id", "target_technology_id", "source_id")
        return table(
            spark, "mart_relation", *(dict(zip(columns, triple)) for triple in triples)
        )

    existing_keys = {
        "technology_key": [9, 4, 2],
        "technology_id": ["T9999", "T0007", "X1"],
    }
    technologies = table_from_columns(
        spark,
        "mart_technology",
        **existing_keys,
        technology_name=["Qel", " Qel ", "Ozo"]
    )
    store.commit(
        {"dim_technology": technologies, RELATIONS: make_edges(("X1", "T0007", "S1"))}
    )
    incoming = table_from_columns(
        spark,
        "mart_technology",
        technology_name=["Ozo", "Qel", "Vex", "qel"],
        category_name="abcd",
    )
    flows = make_edges(
        ("T1", "T2", "S1"),
        ("T1", "T2", "S2"),
        ("T3", "T1", "S1"),
        ("T3", "T3", "S1"),
        ("T4", "T1", ""),
    )
    first_run, second_run = (
        build_merge.merge_build(
            store, incoming.drop("technology_key", "loaded_at"), flows
        )
        for _ in range(2)
    )

    assert list(first_run.values()) == [3, 5, 2, 1, 3, 2] and list(
        second_run.values()
    ) == [5, 5, 0, 3, 3, 0]
    assert rows(build_merge.get_merge_outcome(store.at(2))) == [
        (2, "X1", "Ozo", "matched", "T1", 1),
        (4, "T0007", " Qel ", "matched", "T2", 0),
        (9, "T9999", "Qel", "retained", None, 0),
        (10, "T10000", "Vex", "inserted", "T3", 1),
        (11, "T10001", "qel", "inserted", "T4", 0),
    ]
    assert values(
        store.read("dim_technology").filter("technology_key > 9"), "category_name"
    ) == ["c", "d"]
    assert values(store.read(build_merge.REFUSED_EDGES), "reason") == [
        "empty_source_id",
        "self_edge",
    ]
