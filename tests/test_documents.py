"""Tests for parsing workspace files. The truncated and malformed files are synthetic."""

import hashlib

import pytest

from lorelake.errors import GateError
from lorelake.operators import extraction
from lorelake.plans.landing import import_use_cases
from lorelake.sources import workspace
from lorelake.sources.csv_documents import parse_request_snapshots
from lorelake.sources.json_documents import parse_chunk_lines
from tests.helpers import TABLE_HEADER, files, get_executed_plan, rows, values


def knowledge(spark, *documents):
    return extraction.knowledge_tables(
        files(spark, workspace.KNOWLEDGE_PATH, *documents)
    )


def test_claims_include_lineage(spark):
    line = "  | Retail | A\\|B<br>C | x → y | D |"
    claims_df = extraction.technology_claims(
        knowledge(spark, f"| decoy |\n\n{TABLE_HEADER}{line}\n")
    )
    digest = hashlib.sha256(line.encode()).hexdigest()
    assert rows(claims_df) == [
        (
            "S1",
            "XT000001",
            1,
            5,
            digest,
            "direct_technology",
            1,
            "DIRECT",
            "Retail",
            "A\\|B",
        ),
        (
            "S1",
            "XT000002",
            1,
            5,
            digest,
            "direct_technology",
            2,
            "DIRECT",
            "Retail",
            "C",
        ),
        (
            "S1",
            "XT000003",
            1,
            5,
            digest,
            "indirect_technology",
            1,
            "INDIRECT",
            "Retail",
            "D",
        ),
    ]


def test_manifest_reports_first_error_per_document(spark):
    ambiguous_header = "|대분류|직접 확인되는 기술|흐름|간접기술 흐름|\n"
    expected = {
        "prose": "no_table",
        ambiguous_header + "|a|b|c|d|\n|torn|": "column_count_mismatch",
        ambiguous_header: "no_data_rows",
        ambiguous_header + "|a|b|c|d|": "ambiguous_column",
        TABLE_HEADER + "|a|<br>|c||": "no_technology",
        TABLE_HEADER + "|torn|\nprose\n|a|b|c|d|\nprose\n|torn|": "ok",
    }
    manifest_df = extraction.build_file_manifest(knowledge(spark, *expected))
    assert [status for _, status in rows(manifest_df, "source_id", "status")] == list(
        expected.values()
    )


def test_flow_fragments_keep_tag_only_cells_and_drop_empty_cells(spark):
    fragments_df = extraction.flow_fragments(
        knowledge(spark, TABLE_HEADER + "|a|b|<br>|d|\n|a|b||d|")
    )
    assert values(fragments_df, "flow_fragment_raw") == ["<br>"]


def test_long_document_is_fully_parsed(spark):
    body = "".join(f"| c | tech {n} | | |\n" for n in range(20_000))
    claims_df = extraction.technology_claims(knowledge(spark, TABLE_HEADER + body))
    assert rows(claims_df, "extract_record_id", "technology_raw")[-1] == (
        "XT020000",
        "tech 19999",
    )


def test_extraction_pushes_down_filter_and_prunes_columns_without_shuffle(tiny):
    plan = get_executed_plan(
        extraction.technology_claims(extraction.knowledge_tables(tiny.workspace_files))
    )
    assert (
        "EqualTo(file_path" in plan
        and "locked_sha256" not in plan
        and "Exchange" not in plan
    )


def test_files_without_a_header_are_reported(spark, tmp_path):
    store = import_use_cases(
        files(spark, workspace.USE_CASES_PATH, "Company\nA", None, "\ufeff\r\n"),
        str(tmp_path),
    )
    assert values(store.read("use_cases"), "company_name") == ["A"]
    assert values(store.read("headerless_files"), "source_id") == ["S2", "S3"]


def test_unparseable_cells_are_counted_without_dropping_rows(spark):
    snapshot_df = files(
        spark,
        workspace.REQUEST_DETAIL_PATH,
        'CitationFlag,LatencyMs\nmaybe,"1,2"\n 1 , \n',
    )
    assert rows(
        parse_request_snapshots(snapshot_df),
        "record_number",
        "citation_flag",
        "bad_cells",
    ) == [
        (1, None, 2),
        (2, True, 0),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "{}{}",
        "{}, {}",
        "{'a': 1}",
        '{"a": 1,}',
        "[{}]",
        "{}}",
        '{}, "b": 2',
        '{}],"items":[{}',
    ],
)
def test_chunk_line_must_be_a_single_valid_json_object(spark, line):
    chunk_files_df = files(
        spark, workspace.CHUNKS_PATH, f'{{"chunk_id": "old", "chunk_id": "C1"}}\n{line}'
    )
    assert rows(
        parse_chunk_lines(chunk_files_df), "line_number", "malformed", "chunk_id"
    ) == [(1, False, "C1"), (2, True, None)]
    with pytest.raises(GateError, match="line_number=2"):
        parse_chunk_lines(chunk_files_df, strict=True)


def test_workspaces_are_read_from_a_directory_tree(spark, tmp_path):
    folder = tmp_path / "all (2)" / "S 1" / "source"
    folder.mkdir(parents=True)
    (folder / "knowledge.md").write_text("가온", encoding="utf-8")
    (folder / "image.png").write_bytes(b"\xff\xfe")
    files_df = workspace.read_workspaces(spark, str(tmp_path / "all (2)"))
    assert rows(files_df, "source_id", "file_path", "content") == [
        ("S 1", "source/image.png", None),
        ("S 1", workspace.KNOWLEDGE_PATH, "가온"),
    ]
