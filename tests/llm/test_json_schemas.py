"""All schemas and arguments in these tests are synthetic."""

import json
import random

from pyspark.sql.functions import col

from lorelake.llm.json_values import violations
from tests.helpers import rows
from tests.llm.corpus import create_df

OPTIONAL = {
    "anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}],
    "$defs": {"a/b": {"type": "object"}},
}
RECURSIVE_SCHEMA = {
    "properties": {"size": {"type": "integer"}, "parts": {"items": {"$ref": "#"}}}
}
PATTERN_PROPERTIES_SCHEMA = {
    "patternProperties": {"^x-": {"type": "integer"}},
    "additionalProperties": False,
}
TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "integer": int,
    "null": type(None),
}


def collect_violations(spark, cases):
    records = [
        (n, json.dumps(value), json.dumps(schema))
        for n, (value, schema, *_) in enumerate(cases)
    ]
    df = create_df(spark, "n int, json string, schema string", records)
    return [
        errors for _, errors in rows(df, "n", violations(col("json"), col("schema")))
    ]


def test_validates_refs_combinators_and_constraint_keywords(spark):
    nested_value = {"size": "x"}
    for _ in range(30):
        nested_value = {"parts": [nested_value]}
    cases = [
        (None, OPTIONAL, []),
        ({}, OPTIONAL, []),
        (1, OPTIONAL, ["$: anyOf"]),
        (nested_value, RECURSIVE_SCHEMA, ["$" + ".parts[0]" * 30 + ".size: type"]),
        (1, {"$ref": "#/$defs/none"}, ["$: $ref"]),
        (1, {"$ref": "other.json#/a['"}, ["$: $ref"]),
        (1, {"allOf": [{"$ref": "#"}, {"$ref": "#"}], "minimum": 2}, ["$: minimum"]),
        (4, {"oneOf": [{"multipleOf": 2}, {"multipleOf": 4}]}, ["$: oneOf"]),
        (0.3, {"multipleOf": 0.1, "exclusiveMaximum": 0.3}, ["$: exclusiveMaximum"]),
        (0.35, {"multipleOf": 0.1, "exclusiveMinimum": 0}, ["$: multipleOf"]),
        ("a", {"not": {"const": "a"}, "const": None}, ["$: const", "$: not"]),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        (
            ["a", 1],
            {"prefixItems": [{"type": "integer"}], "items": False},
            ["$[0]: type", "$[1]: false"],
        ),
        (
            {},
            {"minProperties": 1, "pattern": "("},
            ["$: minProperties", "$: unsupported"],
        ),
        (["ab1", "ab", 1], {"items": {"pattern": r"b\d"}}, ["$[1]: pattern"]),
        ({"x-a": 1, "x-b": ""}, PATTERN_PROPERTIES_SCHEMA, ["$.x-b: type"]),
        ({"y": 1}, PATTERN_PROPERTIES_SCHEMA, ["$: additionalProperties"]),
        ([1], {"not": {"contains": {}}}, ["$: unsupported"]),
        (
            [{"size": ""}] * 20_000,
            {"items": RECURSIVE_SCHEMA},
            sorted(f"$[{n}].size: type" for n in range(20_000)),
        ),
    ]
    assert collect_violations(spark, cases) == [expected for *_, expected in cases]


def test_null_or_malformed_input_reports_no_violations(spark):
    records = [
        (None, '{"not":{}}'),
        ("{", '{"not":{}}'),
        ("1", None),
        ("1", "{"),
        ("1", ""),
    ]
    df = create_df(spark, "json string, schema string", records)
    assert rows(df, violations(col("json"), col("schema"))) == [([],)] * len(records)


def random_value(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice([None, "a", 1, 2, 3])
    children = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([children, dict(zip("abc", children))])


def random_schema(rng, depth):
    keywords = {
        "type": rng.choice(list(TYPES)),
        "minimum": 2,
        "required": ["b"],
        "const": random_value(rng, 1),
    }
    if depth:
        left, right = (random_schema(rng, depth - 1) for _ in range(2))
        keywords |= {"items": left, "not": right, "properties": {"a": left, "b": right}}
        keywords |= dict.fromkeys(("allOf", "anyOf", "oneOf"), [left, right])
        if rng.random() < 0.15:
            return {"if": left, rng.choice(["then", "else"]): right}
    return dict(rng.sample(list(keywords.items()), rng.randint(1, 2)))


def is_valid(value, schema):
    validators = {
        "type": lambda name: isinstance(value, TYPES[name]),
        "minimum": lambda minimum: not isinstance(value, int) or value >= minimum,
        "required": lambda names: not isinstance(value, dict)
        or set(names) <= set(value),
        "const": lambda expected: value == expected,
        "items": lambda subschema: not isinstance(value, list)
        or all(is_valid(item, subschema) for item in value),
        "properties": lambda props: (
            not isinstance(value, dict)
            or all(
                is_valid(value[name], props[name]) for name in props if name in value
            )
        ),
        "not": lambda subschema: not is_valid(value, subschema),
        "if": lambda subschema: True,
        "then": lambda subschema: not is_valid(value, schema["if"])
        or is_valid(value, subschema),
        "else": lambda subschema: is_valid(value, schema["if"])
        or is_valid(value, subschema),
        "allOf": lambda subschemas: all(
            is_valid(value, subschema) for subschema in subschemas
        ),
        "anyOf": lambda subschemas: any(
            is_valid(value, subschema) for subschema in subschemas
        ),
        "oneOf": lambda subschemas: sum(
            is_valid(value, subschema) for subschema in subschemas
        )
        == 1,
    }
    return all(validators[keyword](argument) for keyword, argument in schema.items())


def test_results_match_recursive_reference_validator(spark):
    rng = random.Random(1)
    cases = [(random_value(rng, 3), random_schema(rng, 3)) for _ in range(2_000)]
    expected = [is_valid(*case) for case in cases]
    assert [
        not errors for errors in collect_violations(spark, cases)
    ] == expected and 400 < sum(expected) < 1_600
