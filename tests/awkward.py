"""Edge-case test data for every input table.

All data is synthetic, including the chat turns, credentials and corrupted files.
"""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lorelake.schemas import INPUT_SCHEMAS
from lorelake.sources import workspace
from tests.helpers import TABLE_HEADER, at, fill_defaults, hit, vector

NAMES = [
    *(
        "SQL",
        "Zephrel SQL",
        "Zephrel SQL",
        " Padded Hub ",
        "aba",
        "bab",
        "C#",
        ".NET",
        "가온 저장소",
        "Plonk & Trace",
    ),
    *(
        "Norvane Services",
        'Quote "Q", Lite',
        "Mart East",
        "Mart West",
        "🙂 Smile (beta)",
        "Line\r\nBreak",
        "",
        "#Tag",
    ),
]
CLAIMS = [
    *NAMES,
    None,
    " ",
    "\u3000",
    "sql",
    "S.Q.L",
    "zsql",
    "ZSQL!",
    "zephrel-sql",
    "c#",
    "C++",
    "!!",
    "??",
    "mart",
]
FLOWS = [
    *(
        None,
        "",
        " <BR/> ",
        "SQL",
        "SQL ->",
        "-> SQL",
        "SQL → → .NET",
        "SQL → sql",
        "SQL → nothing → .NET",
        "zsql->C#",
    ),
    *(
        "Zephrel SQL, SQL ⇒ ababa ➜ bababab ⟶ 가온\u00a0저장소에 공급 => .net —> cs",
        "🙂 smile (beta) → padded hub/aba",
    ),
    *(
        "plonk-and-trace 분석 구조 → Mart East·Mart West",
        "aaa" * 300 + " SQL → .NET",
        "x" * 600,
        "SQL → .NET",
        "SQL → .NET",
    ),
]
FILES = {
    workspace.KNOWLEDGE_PATH: [
        None,
        "",
        TABLE_HEADER,
        "\ufeff"
        + TABLE_HEADER.replace("\n", "\r")
        + "prose\r|torn|\r| a | SQL<BR >zsql | SQL → C# | C# |\r||||\r",
        TABLE_HEADER + "|a\\|b|x\\\\|<br>|y\\|\n| | | | |\n|:- -:|-|-|-|\n"
        "\u3000|| SQL<br/><br>C# |SQL -> SQL<br>SQL→C#||\n\n|a|b|c|d|",
        TABLE_HEADER + "| a | | A → B | <br> |",
        "대분류 | 직접  **확인되는** 기술 흐름 | 간접기술\n| a | b | c |",
        "|대분류|직접 확인되는 기술|흐름|간접기술|흐름 2|\n|a|b|c|d|e|",
    ],
    workspace.COMPONENTS_PATH: [
        "|Status|Scope|Track|Component|Component ID|\nno rule\n||Status|Scope|Track|Component|Component ID||\n|---|\n"
        "|Blocked|REQUIRED|MAIN|A|CMP_A|\n|Implemented|REQUIRED|MAIN|A|CMP_A|\n|torn|\n| | | | | |\n"
        "|Blocked|REQUIRED|SKILL_PROOF|B|CMP_B|\n|Done|x|main|C| |\n\n|Planned|OPTIONAL|MAIN|D|CMP_D|",
        "|Component ID|Component|Track|Scope|Status|\n|---|\n|CMP_A|A|MAIN|OPTIONAL|Prototype|",
        None,
    ],
    workspace.EVIDENCE_PATH: [
        "|Evidence ID|Component ID|Type|Location|\r\n|---|\r\n|evd-1|CMP_A|SOURCE|``docs/status.md``|\r\n"
        "|evd-1|CMP_X|source|gone|\r\n|E 2| |OUTPUT| |",
        "|Evidence ID|Component ID|Type|Location|",
    ],
    workspace.ARCHITECTURE_PATH: [
        "# 1.2. current main architecture\n### Deep\n```mermaid\nCMP_B --> CMP_Z\nxCMP_A\n```\n"
        "# Target MAIN Architecture\n```mermaid\nCMP_A\n```\n```mermaid\nCMP_A\n```\n"
        "### Skill Proof Flow\n## Other\n```mermaid\nCMP_B\n```",
        None,
    ],
    workspace.USE_CASES_PATH: [
        "\ufeff\r\n Company ,company_name,TechnologyId,USE_CASE,use_case\r\n"
        '"A, Ltd.",,T1,x,"say ""hi""\r\n\r\nback\\"\r\n'
        "\r\n,\u00a0,T1\r\nB,C, T2 ,x,y,z\r\nD",
        "\n\n",
        None,
    ],
    workspace.CHUNKS_PATH: [
        '\ufeff{"chunk_id": 7, "technology_ids": " ", "technology_id": [" T1 ", 2, null, ""], "company": []}\r\n'
        " \n[1]\n"
        '{"a": 1} x\n{"evidence_type": "", "evidenceType": " direct ", "architectureLayer": "BI"}\n'
        'null\n{}\n{"chunk_id": "',
        None,
    ],
    workspace.REQUEST_DETAIL_PATH: [
        "Status,RequestKey,RequestTimestamp,CitationFlag,Site\n success,+1,2025-02-30 00:00:00, TRUE ,x\n"
        "success,9223372036854775808,2025-03-01T01:02:03.5,1\nsuccess,3.0,2025-03-01,maybe\n,,,\n ",
        None,
    ],
    workspace.EXECUTIVE_SUMMARY_PATH: [
        'Site,AIRequests,Categories,Note\n"a,""b""", 5 ,\n',
        "AIRequests\n-1,surplus",
        None,
    ],
    "config/app.env": [
        "PassWord\n= 'made-up-value' password='made-up-value' api_key='short'",
        None,
    ],
}
LONG_TEXT = "sql " * 1001

RECORDS = {
    "workspace_files": [
        {
            "source_id": f"S{n}",
            "file_path": path,
            "content": content,
            "locked_sha256": ["", "stale", None][n % 3],
        }
        for path, contents in FILES.items()
        for n, content in enumerate(contents)
    ],
    "case_study_files": [{"file_path": "source/knowledge.md"}],
    "bronze_technology": [
        {
            "technology_raw": raw_name,
            "category_raw": category,
            "evidence_type": evidence,
            "source_id": source,
            "source_row_number": ["1", " +2 ", "3.0", "2147483648", None][n % 5],
            "ingest_date": date(2025, 3, 1 + n % 2),
        }
        for n, raw_name in enumerate(CLAIMS)
        for category, evidence, source in [
            (" A ", " direct", None),
            ("", "INDIRECT", "SRC001"),
            (None, None, " "),
        ]
        * 2
    ],
    "bronze_relation": [
        {"flow_fragment_raw": f, "source_id": s}
        for f in FLOWS
        for s in (None, " S1\t", "S2")
    ],
    "technology_alias": [
        {"alias_text": alias, "canonical_name": name, "hints": hints}
        for alias, name, hints in [
            *(
                ("zsql", " Zephrel SQL", None),
                ("cs", "C#", None),
                ("q", "SQL", None),
                ("", "SQL", []),
                ("!", "SQL", None),
            ),
            *(
                ("mart", "Mart West", None),
                ("MART", "Mart East", None),
                (None, "SQL", ["SQL"]),
                ("data", "Gone", None),
            ),
            *(
                ("M", None, ["Mart"]),
                ("PT", None, ["plonk and trace", None, ""]),
                ("PT", None, ["Zephrel"]),
            ),
            *(
                ("N", None, ["Zephrel Services"]),
                ("Big", None, ["The Padded Hub Edition"]),
                ("Norvane SQL", None, []),
            ),
        ]
    ],
    "layer_rules": [
        {"canonical_name": name, "layer_code": code, "layer_name": layer}
        for name, code, layer in [
            ("Zephrel SQL", "01", "Source"),
            ("SQL", "05", "Analytics"),
            ("SQL", "03", "Storage"),
        ]
        * 2
    ],
    "layer_sheet": [
        {
            "technology_id": id_,
            "technology_name": name,
            "architecture_layer": layer,
            "layer_order": order,
        }
        for id_, name, layer, order in [
            *(
                ("T1", "sql (old)", "BI", "2"),
                (" T1\u00a0", "Mart", " BI", "x"),
                ("T1", "Padded", "AI", "-3"),
            ),
            *(
                (None, None, "BI", "1"),
                ("T99", "(all)", "BI", "1"),
                ("T2", "Zephrel-SQL", " ", "1"),
                ("T3", "smiley", "AI", None),
            ),
        ]
    ],
    "mart_technology": [
        {"technology_name": name, "category_name": ["A", None, "", " ", "a"][n % 5]}
        for n, name in enumerate(NAMES)
    ],
    "mart_relation": [
        {"source_technology_id": src, "target_technology_id": dst, **overrides}
        for src, dst, overrides in [
            *(
                ("T2", "T1", {}),
                ("T2", "T1", {}),
                ("T1", "T8", {}),
                ("T8", "T2", {}),
                ("T4", "T4", {"source_id": " "}),
            ),
            *(
                ("T5", "T99", {}),
                ("T99", "T6", {}),
                (
                    "T9",
                    "T10",
                    {"relation_type": "Flows_To", "evidence_type": "indirect"},
                ),
            ),
        ]
    ],
    "knowledge_chunks": [
        {
            "content": "SQL stores rows. Rows!",
            "technology_ids": ["T1", None, "", "T1"],
            "content_vector": vector(1),
        },
        {
            "content": "sql STORES rows rows",
            "architecture_layer": [" BI", None],
            "content_vector": vector(3),
        },
        {
            "content": None,
            "technology": ["가온", None],
            "company": [" A ", "A", ""],
            "content_vector": vector(-1, 1),
        },
        {
            "content": " ",
            "evidence_type": None,
            "source_id": None,
            "content_vector": vector(),
        },
        {
            "content": "zebra " * 9,
            "technology_ids": [" T5"],
            "architecture_layer": ["AI"],
            "content_vector": [1.0],
        },
        {
            "content": "x² 7",
            "evidence_type": " indirect",
            "content_vector": vector(float("nan")),
        },
        *(
            {"content": "equal", "category": ["A"], "content_vector": vector(1, 1)}
            for _ in range(40)
        ),
    ],
    "probe_questions": [
        {
            "question": "Rows, rows and SQL?",
            "domain_label": True,
            "question_vector": vector(2),
        },
        {
            "question": "equal 가온",
            "filter_field": "category",
            "filter_value": "A",
            "question_vector": vector(0, 1),
        },
        {
            "question": "equal",
            "filter_field": "content",
            "filter_value": "equal",
            "question_vector": vector(1),
        },
        {
            "question": "rows",
            "filter_field": "technology_ids",
            "filter_value": "T1",
            "question_vector": vector(1),
        },
        {
            "question": "zebra",
            "filter_field": "company",
            "domain_label": True,
            "question_vector": [None] * 32,
        },
        {
            "question": "unPADDED\u3000 hubs",
            "domain_label": False,
            "question_vector": vector(float("inf")),
        },
        {"question": None, "domain_label": False, "question_vector": vector(-1)},
        {"question": LONG_TEXT},
    ],
    "ask_log": [
        {
            "hits": [
                hit("C1", "T1", None, ""),
                None,
                hit("C1", "T2"),
                hit("gone"),
                hit(None),
            ],
            "latency_ms": 1,
            "user_id": "u",
        },
        {
            "hits": [None],
            "latency_ms": 1,
            "user_id": " ",
            "channel": "web",
            "answer": " ",
            "model_name": "a,b",
        },
        {
            "hits": [],
            "latency_ms": 0,
            "session_id": "\u00a0",
            "question": " zebra ",
            "answer": "x",
        },
        {
            "hits": None,
            "status": "error",
            "requested_at": at(microseconds=-1),
            "logged_at": at(days=60),
        },
        {
            "hits": [hit("C3", "T99", " T1"), {"chunk_id": "C4"}],
            "session_id": None,
            "status": "Success",
        },
        {
            "hits": [hit("C5", "T5")],
            "question": "zebra",
            "session_id": " s1 ",
            "requested_at": at(days=2),
        },
        {"hits": [hit("C2", "T99")], "question": "\u3000"},
        *[{"request_id": "twice", "question": LONG_TEXT, "hits": [hit("C1", "T1")]}]
        * 2,
    ],
    "feedback_log": [
        {"interaction_id": " r1 ", "score": 1, "user_id": ""},
        {"interaction_id": "r1", "score": -1, "user_id": " "},
        {"interaction_id": "r1", "score": 5, "created_at": at(days=1)},
        {"interaction_id": "r2", "score": None, "created_at": at(microseconds=-1500)},
        {"interaction_id": "r3", "score": 0, "session_id": "other"},
        {"interaction_id": None, "session_id": None},
        {"interaction_id": " "},
        *[{"feedback_id": "twice", "interaction_id": "unknown", "score": 1}] * 2,
    ],
}


def write_tables(output_dir: Path, records: dict[str, list[dict]] = RECORDS) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            fill_defaults(name, records[name]), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
