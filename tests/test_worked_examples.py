"""Small examples with hand-computed expected results. All requests and feedback are synthetic."""

import pytest

from lorelake.queries.catalog import discover_queries
from lorelake.schemas import INPUT_SCHEMAS
from tests.awkward import write_tables
from tests.helpers import at, hit, rows

COMPONENTS = """| Component ID | Component | Track | Scope | Status |
|---|---|---|---|---|
| CMP_A | a | MAIN | REQUIRED | Implemented |
| CMP_B | b | MAIN | REQUIRED | Planned |
| CMP_B | b | MAIN | REQUIRED | Blocked |
| CMP_C | c | SKILL_PROOF | REQUIRED | Implemented |
| CMP_D | d | side | maybe | done |
"""
EVIDENCE = """| Evidence ID | Component ID | Type | Location |
|---|---|---|---|
| EVD-1 | CMP_A | SOURCE | `docs/status.md` |
| EVD-1 | CMP_A | EXECUTION | docs/status.md |
| evd-2 | CMP_A | OUTPUT | docs/gone.md |
| E3 | CMP_Z | PHOTO | docs/status.md |
"""
ARCHITECTURE = """## 1. Current MAIN Architecture
```mermaid
CMP_A --> CMP_B --> CMP_X
```
## Target MAIN Architecture
```mermaid
CMP_A --> CMP_C
```
"""


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, **records):
        return rows(
            discover_queries()[name](
                spark,
                write_tables(tmp_path, dict.fromkeys(INPUT_SCHEMAS, []) | records),
            )
        )

    return run_query


def make_workspace_records(contents: dict[str, str]) -> list[dict]:
    return [
        {"source_id": "S1", "file_path": path, "content": content}
        for path, content in contents.items()
    ]


def test_registry_lint_findings(result):
    files = make_workspace_records(
        {"docs/status.md": COMPONENTS, "docs/evidence.md": EVIDENCE}
    )
    assert [
        finding for _, *finding in result("registry_lint", workspace_files=files)
    ] == [
        ["bad_evidence_id", "E3"],
        ["bad_evidence_type", "PHOTO"],
        ["bad_location", "docs/gone.md"],
        ["bad_scope", "CMP_D"],
        ["bad_status", "CMP_D"],
        ["bad_track", "CMP_D"],
        ["blocked_required", "CMP_B"],
        ["duplicate_component", "CMP_B"],
        ["duplicate_evidence", "EVD-1"],
        ["incomplete_evidence", "CMP_C"],
        ["not_ready", "CMP_B"],
        ["unknown_component", "CMP_Z"],
    ]


def test_architecture_view_lint_findings(result):
    files = make_workspace_records(
        {"docs/status.md": COMPONENTS, "docs/architecture.md": ARCHITECTURE}
    )
    assert result("architecture_view_lint", workspace_files=files) == [
        ("S1", "current", "CMP_B", "not_allowed"),
        ("S1", "current", "CMP_X", "unregistered"),
        ("S1", "skill", "CMP_C", "missing"),
        ("S1", "target", "CMP_B", "missing"),
        ("S1", "target", "CMP_C", "not_allowed"),
    ]


def test_layer_sheet_name_matching(result):
    technologies = [
        {"technology_name": name}
        for name in ("Qel Hub", "QEL-hub (old)", "Ozo East", "Ozo West")
    ]
    sheet = [
        {"technology_name": name}
        for name in ("qel hub!", "The Ozo Eastern", "Ozo", "(note)", "Vex")
    ]
    assert result(
        "layer_sheet_name_match", mart_technology=technologies, layer_sheet=sheet
    ) == [
        (1, "exact", "T2"),
        (2, "contained", "T3"),
        (3, "ambiguous", None),
        (4, "none", None),
        (5, "none", None),
    ]


def test_grounding_drift(result):
    chunks = [{"technology_ids": ["T1", "T2", "", None]}]
    requests = [
        {"hits": hits}
        for hits in (
            [hit("C1", "T2", "T1", "T1")],
            [hit("C1", "T1"), hit("C9", "T7")],
            None,
        )
    ]
    assert result(
        "grounding_drift_audit", knowledge_chunks=chunks, ask_log=requests
    ) == [("r2", ["T7"], ["T2"], 1)]


def test_flow_patterns(result):
    flows = [
        {"flow_fragment_raw": flow}
        for flow in ("Qel Hub -> x", "qel → OZO/x", "qel → OZO/x", "a<br>b", None)
    ]
    technologies = [{"technology_name": name} for name in ("Qel", "Qel Hub", "Ozo")]
    profile = result(
        "flow_pattern_profile", bronze_relation=flows, mart_technology=technologies
    )
    assert len(profile) == 17
    assert {metric: count for metric, count in profile if count} == {
        **{"all_rows": 5, "→": 2, "->": 1, ">": 1, "/": 2},
        **{"any_arrow": 3, "one_or_more_matches": 3, "two_or_more_matches": 2},
    }


def test_semantic_measures_distinguish_daily_and_per_request_averages(result):
    measures = result(
        "semantic_measures",
        mart_technology=[{}, {}],
        mart_relation=[
            {"source_technology_id": source, "target_technology_id": "T2"}
            for source in ("T1", "T1", "T9")
        ],
        workspace_files=make_workspace_records(
            {
                "landing/company_usecase.csv": "company,technology_id\nA,T1\nA,T1\nA,T2\nB,T2"
            }
        ),
        ask_log=[
            *[
                {"latency_ms": 100, "hits": [hit("C1")]},
                {"latency_ms": 200},
                {"status": "error"},
            ],
            {"latency_ms": 900, "requested_at": at(days=1)},
        ],
        feedback_log=[
            {"interaction_id": "r1", "score": 1},
            {"interaction_id": "r4", "score": 0},
        ],
    )
    assert measures == [(2, 2, 3, 0.75, 0.25, 525.0, 0.5, 400.0)]


def test_conformed_chunks(result):
    chunk = {
        "content": " kept ",
        "technology_ids": ["T2", " T1\u3000", "T2", "t1", "", None],
        "category": ["Retail", "retail"],
        "company": ["ACME, Inc.", "Zed", "Nobody"],
        "architecture_layer": ["BI", "AI ", "Cellar"],
        "evidence_type": " indirect",
    }
    unmatched = [
        "architecture_layer:Cellar",
        "category:retail",
        "company:Nobody",
        "technology_ids:t1",
    ]
    conformed = result(
        "conform_chunks",
        knowledge_chunks=[chunk, {"evidence_type": "rumour"}],
        mart_technology=[{"technology_name": "Zeta"}, {"technology_name": "Alpha"}],
        bronze_technology=[
            {"category_raw": "Retail", "source_id": source} for source in ("S2", "S1")
        ],
        workspace_files=make_workspace_records(
            {"landing/company_usecase.csv": "company\nZed"}
        ),
        case_study_files=make_workspace_records(
            {"landing/company_usecase.csv": "company\nAcme"}
        ),
    )
    ids_and_names = (
        ["T1", "T2"],
        ["Zeta", "Alpha"],
        ["CAT0001"],
        ["Retail"],
        ["COM0001", "COM0002"],
        ["Acme", "Zed"],
    )
    assert conformed == [
        ("C1", " kept ", "S1", *ids_and_names, ["AI", "BI"], "INDIRECT", unmatched),
        ("C2", None, "S1", *[[]] * 7, None, []),
    ]


def test_length_constraints_count_utf16_units_and_allow_empty_strings(result):
    assert result(
        "mart_constraint_gate",
        ask_log=[{"status": "😀" * 16}, {"status": "😀" * 16 + " "}, {"status": ""}],
        workspace_files=make_workspace_records(
            {"landing/company_usecase.csv": "company,technology_id\nA,T1\nB,"}
        ),
    ) == [
        ("request", "r2", "status", "too_long", 33),
        ("use_case", "S1:2", "technology_id", "missing", None),
    ]
