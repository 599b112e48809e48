"""Tests for declarative data quality rules on arbitrary tables."""

import json

import pytest

from lorelake.cli import main
from lorelake.errors import GateError
from lorelake.operators.rule_lists import rule_violations
from lorelake.plans.audits import check_rules
from lorelake.storage.store import TableStore
from tests.helpers import get_executed_plan, rows

ORDER = {"table": "orders", "subject": "order.id"}
RULES = [
    ORDER | {"name": "twice", "kind": "unique"},
    ORDER | {"name": "twice_in_shop", "kind": "unique", "scope": ["shop"]},
    ORDER
    | {
        "name": "no_lines",
        "kind": "references",
        "other_table": "lines",
        "other_subject": "subject",
    },
    ORDER
    | {"name": "void_with_lines", "kind": "forbidden", "where": "state = 'void'"}
    | {"other_table": "lines", "other_subject": "subject"},
    ORDER
    | {
        "name": "incomplete",
        "kind": "required_set",
        "where": "state = 'sent'",
        "column": "part",
        "values": [1, 2],
    }
    | {"other_table": "lines", "other_subject": "subject"},
    ORDER | {"name": "bad", "kind": "condition", "holds": "total > 0"},
    ORDER
    | {"name": "bad", "kind": "allowed", "column": "state", "values": ["sent", "void"]},
    {
        "name": "shop_shape",
        "kind": "shape",
        "table": "orders",
        "subject": "shop",
        "pattern": "a|b",
    },
]


@pytest.fixture
def tables(spark):
    orders = """(1, 'a', 'sent', 5), (1, 'b', 'sent', 5), (2, 'ab', 'void', NULL), (3, NULL, 'Sent', -1),
                (3, NULL, 'sent', 1), (NULL, '', 'lost', -1), (4, 'a\\n', NULL, 1)"""
    return {
        "orders": spark.sql(f"VALUES {orders}").toDF(
            "order.id", "shop", "state", "total"
        ),
        "lines": spark.sql(
            "VALUES (1L, 1), (1, 2), (2, 1), (NULL, 2), (4, NULL), (9, 1)"
        ).toDF("subject", "part"),
    }


def test_each_rule_kind_reports_violating_subjects_and_their_row_counts(tables):
    assert rows(
        rule_violations(tables, RULES), "rule_name", "subject", "row_count"
    ) == [
        *[
            ("bad", "2", 1),
            ("bad", "3", 2),
            ("incomplete", "3", 2),
            ("no_lines", "3", 2),
        ],
        *[("shop_shape", "", 1), ("shop_shape", "a\n", 1), ("shop_shape", "ab", 1)],
        *[
            ("twice", "1", 2),
            ("twice", "3", 2),
            ("twice_in_shop", "3", 2),
            ("void_with_lines", "2", 1),
        ],
    ]


def test_rules_on_same_subject_share_scans_and_avoid_joins(tiny):
    rule = {"table": "layer_sheet", "subject": "technology_id", "name": "any"}
    lookup_rules = [
        rule | {"kind": kind, "other_table": "mart_technology"}
        for kind in ("references", "forbidden")
    ]
    rules = [
        *lookup_rules,
        rule | {"kind": "unique"},
        rule | {"kind": "shape", "pattern": "T.*"},
    ]
    plan = get_executed_plan(
        rule_violations(
            {"layer_sheet": tiny.layer_sheet, "mart_technology": tiny.mart_technology},
            rules,
        )
    )
    assert plan.count("FileScan") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    "fault, complaint",
    [
        ({"kind": "pretty"}, "unknown kind"),
        ({"kind": "unique", "table": "nowhere"}, "unknown table"),
        ({"kind": "unique", "subject": "nothing"}, "nothing"),
        ({"kind": "unique", "pattern": "x"}, "can't have pattern"),
        ({"kind": "references"}, "lacks other_table"),
        ({"kind": "references", "other_table": "lines"}, "order.id"),
        ({"kind": "condition", "holds": "missing > 1"}, "missing"),
        ({"kind": "condition", "holds": "total >"}, "unusable"),
        ({"kind": "allowed", "values": "sent"}, "needs a list"),
        ({"kind": "shape", "pattern": "("}, "unusable"),
    ],
)
def test_list_with_invalid_rule_is_rejected_before_checks_run(
    store, tables, fault, complaint
):
    with pytest.raises(GateError, match=complaint):
        check_rules(store, tables, [*RULES, ORDER | {"name": "last"} | fault])
    assert not store.tables


def test_cli_runs_rules_from_json_file(spark, tables, tmp_path):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    passing_rules = [
        {
            "name": "known_part",
            "kind": "allowed",
            "table": "lines",
            "subject": "part",
            "values": [1, 2],
        }
    ]
    for rules, status, violation_count in ((RULES, 1, 11), (passing_rules, 0, 0)):
        (path := tmp_path / f"{status}.json").write_text(json.dumps(rules))
        assert (
            main(
                f"check-rules --data {tmp_path} --reports {tmp_path}/reports --rules {path}".split()
            )
            == status
        )
        assert (
            TableStore(spark, f"{tmp_path}/reports").rows("rule_violations")
            == violation_count
        )
