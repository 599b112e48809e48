"""Tests for chat formatting and tool call validation. All conversations, calls and results are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from lorelake.llm.chat import format_conversations, link_tool_calls
from lorelake.llm.json_values import canonical, violations
from tests.helpers import recorded_plans, rows
from tests.llm.corpus import create_df, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_CALL_SCHEMA = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, depends_on array<string>"
TOOL_RESULT_SCHEMA = "conv_id bigint, call_id string, content string"
TRIP_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"properties": {"by": {"enum": ["bus", 7, None]}}},
        },
    },
}


def linked(spark, calls, results):
    tools = [
        ("trip", json.dumps(TRIP_JSON_SCHEMA)),
        ("free", None),
        (None, "{}"),
        ("bad", "{"),
        ("odd", '{"contains":{}}'),
    ]
    tables = zip(
        (TOOL_CALL_SCHEMA, TOOL_RESULT_SCHEMA, "tool string, parameters string"),
        (calls, results, tools),
    )
    return link_tool_calls(
        *(
            with_conflicting_columns(create_df(spark, schema, records))
            for schema, records in tables
        )
    )


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_equivalent_json_values_have_same_canonical_form(spark):
    cases = {
        ' { "b" : [1.50, {"z":null,"a":true}], "a":"\\u00e9\\/\\n" } ': '{"a":"é/\\n","b":[1.5,{"a":true,"z":null}]}',
        '[1e2, 100.0, -1.25E+1, 12e-5, -0e7, "1e2 \\" 3e1", true]': '[100,100,-12.5,0.00012,0,"1e2 \\" 3e1",true]',
        "[6.02214076e23, 1e-60, 10e-61]": "[602214076000000000000000,1.0E-60,1.0E-60]",
        "9" * 38: "9" * 38,
        **dict.fromkeys(
            ["1e400", "1e-99999999999", "1234567" * 6, "0." + "3" * 50, "01e1", "1e"]
        ),
        '{"a":1,"a":2}': None,
        '{"a":': None,
        '{"a":1} x': None,
        '{"a":1},{"a":1}': None,
        "": None,
        None: None,
    }
    assert (
        dict(
            rows(create_df(spark, "json string", zip(cases)), "json", canonical("json"))
        )
        == cases
    )


def test_validates_nested_arguments_against_json_schema(spark):
    cases = {
        '{"city":"Oslo","days":2.0,"stops":[{"by":7},{"by":null}]}': [],
        '{"city":"Oslo","days":null}': [],
        '{"days":"2","extra":1}': [
            "$.days: type",
            "$: additionalProperties",
            "$: required",
        ],
        '{"city":"é","days":0.5}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city":null,"days":10}': ["$.city: type", "$.days: maximum"],
        '{"city":"Oslo","stops":[1,{"by":"7"},{}]}': [
            "$.stops: maxItems",
            "$.stops[1].by: enum",
        ],
        "[]": ["$: type"],
    }
    df = create_df(spark, "json string", zip(cases))
    assert (
        dict(
            rows(df, "json", violations(col("json"), lit(json.dumps(TRIP_JSON_SCHEMA))))
        )
        == cases
    )


def test_link_tool_calls_reports_every_error_type(spark):
    cases = {
        "fine": ((1, "trip", '{"city": "Oslo"}', None), []),
        "bare": ((2, "free", None, ["fine", None]), []),
        "lost": ((1, "free", "{}", []), ["missing_result"]),
        "twice": ((1, "free", "{}", []), ["conflicting_calls", "conflicting_results"]),
        "alien": ((1, None, "{}", []), ["unknown_tool"]),
        "torn": ((1, "trip", "{", []), ["malformed_arguments"]),
        "huge": ((1, "free", "[1e400]", []), ["inexact_number"]),
        "blind": ((1, "bad", "{}", []), ["malformed_schema"]),
        "vague": ((1, "odd", "[]", []), ["unsupported_schema"]),
        "wrong": ((1, "trip", "{}", []), ["invalid_arguments"]),
        "loose": ((1, "free", "{}", ["nowhere"]), ["unknown_dependency"]),
        "early": ((0, "free", "{}", ["fine"]), ["later_dependency"]),
        "hen": ((1, "free", "{}", ["egg"]), ["cyclic_dependency"]),
        "egg": ((1, "free", "{}", ["hen", "fine"]), ["cyclic_dependency"]),
    }
    calls = [
        (None, turn, call_id, *rest) for call_id, ((turn, *rest), _) in cases.items()
    ]
    calls += [
        (None, 1, "fine", "trip", '{"city":"Oslo"}', []),
        (None, 1, "twice", "free", "[]", []),
    ]
    results = [
        (None, call_id, None) for call_id in [*cases, "fine"] if call_id != "lost"
    ]
    results += [(None, "twice", "x"), (2, "lost", "")]
    expected = [
        (None, call_id, problems) for call_id, (_, problems) in sorted(cases.items())
    ]
    expected += [(2, "lost", ["orphan_result"])]
    assert (
        rows(linked(spark, calls, results), "conv_id", "call_id", "problems")
        == expected
    )


def test_step_equals_longest_dependency_path_length(spark):
    rng = random.Random(1)
    calls = []
    expected_steps = {}
    for call_id in map(str, rng.sample(range(1000), 120)):
        dependencies = rng.sample(
            list(expected_steps)[-14:], min(len(expected_steps), rng.randint(0, 2))
        )
        expected_steps[call_id] = max(
            (expected_steps[dependency] + 1 for dependency in dependencies), default=0
        )
        calls.append((1, 1, call_id, "free", "{}", dependencies))
    assert (
        dict(rows(linked(spark, calls, []), "call_id", "step")) == expected_steps
        and max(expected_steps.values()) > 5
    )


def test_formats_conversation_as_ordered_canonical_json_without_python_udfs(
    spark, as_if_large
):
    messages = [
        (1, 1, "assistant", "Done."),
        (1, 0, "user", 'Plan "it"\n😀'),
        (1, 0, "user", 'Plan "it"\n😀'),
    ]
    calls = [
        (1, 1, "a", "trip", '{"days": 2, "city": "Oslo"}', ["b"]),
        (1, 1, "b", "free", None, None),
    ]
    with recorded_plans() as plans:
        tool_use_df = linked(spark, calls, [(1, "a", "booked"), (1, "b", "Oslo")])
        formatted_df = format_conversations(
            with_conflicting_columns(create_df(spark, MESSAGE_SCHEMA, messages)),
            tool_use_df,
        )
        formatted_df.write.format("noop").mode("append").save()
    assert not [plan for plan in plans if "Python" in plan or "InArrow" in plan]

    def build_tool_messages(call_id, name, arguments, content):
        call = {
            "id": call_id,
            "type": "function",
            "function": {"name": name, "arguments": arguments},
        }
        result = {"role": "tool", "tool_call_id": call_id, "content": content}
        return {"role": "assistant", "tool_calls": [call]}, result

    expected = [
        {"role": "user", "content": 'Plan "it"\n😀'},
        *build_tool_messages("b", "free", {}, "Oslo"),
        *build_tool_messages("a", "trip", {"city": "Oslo", "days": 2}, "booked"),
        {"role": "assistant", "content": "Done."},
    ]
    assert rows(formatted_df) == [
        (1, 0, 6, 2, [], to_canonical_json({"messages": expected}), True)
    ]


def test_splits_long_conversations_and_reports_invalid_rows(spark):
    messages = [(1, 3 * turn, "user", str(turn)) for turn in range(250)] + [
        (2, 0, "user", "x" * 2_000_000)
    ]
    messages += [
        (None, None, "user", "last"),
        (None, 5, None, None),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ]
    tool_use_df = linked(spark, [(3, 0, None, "trip", "{", None)], [])
    formatted_df = format_conversations(
        create_df(spark, MESSAGE_SCHEMA, messages), tool_use_df, part_entries=100
    )
    null_id_row, *parts, long_text_row, malformed_row = rows(
        formatted_df, "conv_id", "part", "problems", "json"
    )

    def get_contents(row):
        return [message["content"] for message in json.loads(row[-1])["messages"]]

    assert null_id_row[2] == ["missing_turn", "unknown_role"] and get_contents(
        null_id_row
    ) == ["", "a", "b", "last"]
    assert [text for part in parts for text in get_contents(part)] == list(
        map(str, range(250))
    ) and len(parts) == 3
    assert get_contents(long_text_row) == ["x" * 2_000_000]
    assert (
        malformed_row[2] == ["malformed_arguments", "missing_result"]
        and '"arguments":"{"' in malformed_row[3]
    )


def test_parts_keep_calls_with_results_and_share_valid_flag(spark):
    messages = [
        (1, turn, "assistant" if turn else "nobody", "text") for turn in range(7)
    ]
    calls = [
        (1, turn, f"{turn}{suffix}", "free", "{}", [])
        for turn in range(7)
        for suffix in "abc"[: turn % 4]
    ]
    tool_use_df = linked(spark, calls, [(1, call[2], "done") for call in calls])
    parts = rows(
        format_conversations(
            create_df(spark, MESSAGE_SCHEMA, messages), tool_use_df, part_entries=3
        ),
        "json",
        "valid",
    )
    for text, valid in parts:
        part_messages = json.loads(text)["messages"]
        call_ids = [
            message["tool_calls"][0]["id"]
            for message in part_messages
            if "tool_calls" in message
        ]
        assert (
            call_ids
            == [
                message["tool_call_id"]
                for message in part_messages
                if message["role"] == "tool"
            ]
            and not valid
        )
    assert len(parts) == 4 and sum(
        text.count("tool_call_id") for text, _ in parts
    ) == len(calls)


@pytest.mark.parametrize("results", [[], [(1, "a", "alone")]])
def test_handles_empty_input_tables(spark, results):
    formatted_df = format_conversations(
        create_df(spark, MESSAGE_SCHEMA, []), linked(spark, [], results)
    )
    assert rows(formatted_df, "problems") == [(["orphan_result"],)] * len(results)
