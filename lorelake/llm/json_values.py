"""JSON canonicalization and JSON Schema validation as column expressions on Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    least,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_like,
    regexp_replace,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
    zip_with,
)

from lorelake.functions.arrays import (
    after,
    let,
    null_to_empty_array,
    running_totals,
    singleton_array,
    string_array_literal,
)
from lorelake.llm.columns import slice_by_index
from lorelake.llm.json_numbers import expand_exponents

UNSUPPORTED = "unsupported"

# JSON Schema assertion keywords that this validator doesn't support.
_UNCHECKED_KEYWORDS = (
    "$dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired dependentSchemas "
    "propertyNames unevaluatedItems unevaluatedProperties"
).split()

# A node holds a value, its subschema, the applicator keyword that produced it, and the references already visited.
_NODE_TYPE = "struct<path: string, value: variant, schema: variant, via: string, followed: array<string>>"
_LEVEL_TYPE = (
    "array<struct<path: string, via: string, faults: array<string>, children: int>>"
)
_TRAVERSAL_STATE_TYPE = (
    f"struct<pending: array<{_NODE_TYPE}>, levels: array<{_LEVEL_TYPE}>>"
)
_RESULTS_TYPE = "array<struct<via: string, faults: array<string>>>"

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_DEPTH = 1000
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_strict(json: Column | str) -> Column:
    """Parse JSON text into a variant; return null if it is malformed or has duplicate object keys.

    Spark's parser ignores trailing content. To detect it, the text is also parsed wrapped in an array and in
    an object, since only a single value is valid in both.
    """
    in_array, in_object = (
        try_parse_json(format_string(template, json))
        for template in ("[%s]", '{"":%s}')
    )
    return when(in_array.isNotNull() & in_object.isNotNull(), try_parse_json(json))


def canonical(json: Column | str) -> Column:
    """Canonicalize JSON text by sorting keys, removing whitespace between tokens and normalizing literals.

    Return null if the text is malformed or a number would lose precision.
    """
    return let(
        expand_exponents(json),
        lambda expanded: when(
            expanded.isNotNull(), to_json(parse_json_strict(expanded))
        ),
    )


def violations(json: Column, schema: Column) -> Column:
    """Validate JSON text against a per-row JSON Schema and return the violations as ``path: keyword`` strings.

    Values are paired with their subschemas breadth-first, to any depth, and the results are then aggregated
    bottom-up. Supported keywords are type, enum, const, pattern, required, properties, patternProperties,
    additionalProperties, items, prefixItems, uniqueItems, multipleOf, all bounds, allOf, anyOf, oneOf, not, if,
    then, else, and local ``$ref``. An unresolvable reference is a violation, and a circular reference that doesn't
    descend into the value is followed once. Any other assertion or invalid regex that applies to a value is
    reported as ``path: unsupported``. Annotations such as format are ignored.
    """
    max_depth = least(regexp_count(json, lit(r"[\[{]")), lit(_MAX_DEPTH))
    max_passes = when(schema.contains("$ref"), max_depth + 1).otherwise(1)
    max_steps = (regexp_count(schema, lit(r"\{")) + 2) * max_passes

    def build_levels(root_schema: Column) -> Column:
        initial_state = struct(
            array(_make_node(lit("$"), parse_json_strict(json), root_schema)), array()
        ).cast(_TRAVERSAL_STATE_TYPE)
        return _iterate_while_pending(
            initial_state, max_steps, lambda state: _expand_level(state, root_schema)
        )["levels"]

    results = aggregate(
        let(try_parse_json(schema), build_levels),
        array().cast(_RESULTS_TYPE),
        _fold_level,
    )
    return sort_array(array_distinct(null_to_empty_array(flatten(results["faults"]))))


def _iterate_while_pending(
    initial_state: Column, max_steps: Column, step: Callable[[Column], Column]
) -> Column:
    """Apply ``step`` until no nodes are pending. No-op steps still copy the state, so they are skipped in batches."""
    iterations = array_repeat(lit(0), ceil(sqrt(max_steps)).cast("int"))

    def iterate(start_state: Column, advance: Callable[[Column], Column]) -> Column:
        return aggregate(
            iterations,
            start_state,
            lambda acc, _: when(size(acc["pending"]) > 0, advance(acc)).otherwise(acc),
        )

    return iterate(initial_state, lambda state: iterate(state, step))


def _expand_level(state: Column, root_schema: Column) -> Column:
    """Record the pending nodes' direct violations and enqueue their children. Levels are stored deepest first."""

    def summarize_node(node: Column, children: Column) -> Column:
        return struct(
            node["path"],
            node["via"],
            _find_violations(node, root_schema),
            size(children),
        )

    def build_next_state(children: Column) -> Column:
        level = zip_with(state["pending"], children, summarize_node).cast(_LEVEL_TYPE)
        return struct(flatten(children), concat(array(level), state["levels"])).cast(
            _TRAVERSAL_STATE_TYPE
        )

    return let(
        transform(state["pending"], lambda node: _child_nodes(node, root_schema)),
        build_next_state,
    )


def _fold_level(below: Column, level: Column) -> Column:
    """Compute a level's validation results from the child results in ``below``, which are ordered by parent."""

    def merge_results(node: Column, children: Column) -> Column:
        def count_valid(applicator: str) -> Column:
            valid_children = F.filter(
                children,
                lambda child: (child["via"] == applicator)
                & (size(child["faults"]) == 0),
            )
            return when(
                array_contains(children["via"], applicator), size(valid_children)
            )

        def propagate_errors(child: Column) -> Column:
            return F.filter(
                child["faults"],
                lambda error: (child["via"] == "allOf") | error.endswith(UNSUPPORTED),
            )

        failure_conditions = {
            "anyOf": count_valid("anyOf") == 0,
            "oneOf": count_valid("oneOf") != 1,
            "not": count_valid("not") > 0,
            "then": (count_valid("if") > 0) & (count_valid("then") == 0),
            "else": (count_valid("if") == 0) & (count_valid("else") == 0),
        }
        child_errors = flatten(transform(children, propagate_errors))
        return struct(
            node["via"],
            concat(
                node["faults"],
                child_errors,
                _format_violations(node, failure_conditions),
            ),
        )

    def evaluate_node(node: Column, end_offset: Column) -> Column:
        return let(
            slice_by_index(below, end_offset - node["children"], node["children"]),
            lambda child_results: merge_results(node, child_results),
        )

    return zip_with(level, running_totals(level["children"]), evaluate_node).cast(
        _RESULTS_TYPE
    )


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    applicator: str = "allOf",
    followed: Column | None = None,
) -> Column:
    return struct(
        path,
        value,
        schema,
        lit(applicator),
        string_array_literal() if followed is None else followed,
    ).cast(_NODE_TYPE)


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$['{keyword}']", data_type)


def _child_nodes(node: Column, root_schema: Column) -> Column:
    """Build child nodes for a value's properties or items, and for each subschema applied to the value itself."""
    path = node["path"]
    value = node["value"]
    followed = node["followed"]
    reference = _get_keyword(node, "$ref", "string")

    def make_property_nodes(entry: Column) -> Column:
        additional_schemas = array(
            when(
                ~_forbids_additional_properties(node),
                _get_keyword(node, "additionalProperties", "variant"),
            )
        )
        schemas = let(
            _property_subschemas(node, entry["key"]),
            lambda matched: when(size(matched) > 0, matched).otherwise(
                additional_schemas
            ),
        )
        return transform(
            schemas,
            lambda schema: _make_node(
                concat_ws(".", path, entry["key"]), entry["value"], schema
            ),
        )

    def make_item_node(element: Column, index: Column) -> Column:
        prefix_schema = get(_get_keyword(node, "prefixItems", "array<variant>"), index)
        schema = coalesce(prefix_schema, _get_keyword(node, "items", "variant"))
        return _make_node(
            concat(path, lit("["), index.cast("string"), lit("]")), element, schema
        )

    def make_branch_nodes(applicator: str) -> Column:
        schemas = _get_keyword(node, applicator, "array<variant>")
        return null_to_empty_array(
            transform(
                schemas,
                lambda schema: _make_node(path, value, schema, applicator, followed),
            )
        )

    property_nodes = flatten(
        transform(
            map_entries(value.try_cast("map<string,variant>")), make_property_nodes
        )
    )
    item_nodes = transform(value.try_cast("array<variant>"), make_item_node)
    ref_schema = when(
        ~array_contains(followed, reference), _resolve_ref(reference, root_schema)
    )
    single_schema_nodes = array(
        _make_node(path, value, ref_schema, followed=array_append(followed, reference)),
        *(
            _make_node(
                path,
                value,
                _get_keyword(node, applicator, "variant"),
                applicator,
                followed,
            )
            for applicator in ("not", "if", "then", "else")
        ),
    )
    children = concat(
        coalesce(property_nodes, item_nodes, array()),
        *map(make_branch_nodes, ("allOf", "anyOf", "oneOf")),
        single_schema_nodes,
    )
    return F.filter(
        children, lambda child: child["schema"].isNotNull() & child["value"].isNotNull()
    )


def _property_subschemas(node: Column, key: Column) -> Column:
    """Return the subschemas in ``properties`` and ``patternProperties`` that match ``key``."""
    patterns = null_to_empty_array(
        map_entries(_get_keyword(node, "patternProperties", "map<string,variant>"))
    )
    pattern_schemas = F.filter(
        patterns, lambda entry: _try_regex_match(entry["key"], key)
    )["value"]
    return concat(
        singleton_array(
            try_element_at(_get_keyword(node, "properties", "map<string,variant>"), key)
        ),
        pattern_schemas,
    )


def _try_regex_match(pattern: Column, text: Column) -> Column:
    """Return whether the text contains a match. An invalid pattern returns null instead of failing the job."""
    is_valid_regex = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()
    return when(pattern.isNotNull() & is_valid_regex, regexp_like(text, pattern))


def _is_unsupported(node: Column) -> Column:
    property_patterns = null_to_empty_array(
        map_keys(_get_keyword(node, "patternProperties", "map<string,variant>"))
    )
    patterns = concat(
        singleton_array(_get_keyword(node, "pattern", "string")), property_patterns
    )
    return (
        arrays_overlap(
            map_keys(node["schema"].try_cast("map<string,variant>")),
            string_array_literal(_UNCHECKED_KEYWORDS),
        )
        | _get_keyword(node, "items", "array<variant>").isNotNull()
        | exists(patterns, lambda pattern: _try_regex_match(pattern, lit("")).isNull())
    )


def _resolve_ref(reference: Column, root_schema: Column) -> Column:
    """Resolve a JSON Pointer such as ``#/$defs/stop`` against the root schema; return null if it isn't found."""

    def resolve_segment(subschema: Column, segment: Column) -> Column:
        key = regexp_replace(regexp_replace(segment, "~1", "/"), "~0", "~")
        member = try_element_at(subschema.try_cast("map<string,variant>"), key)
        return coalesce(
            member, get(subschema.try_cast("array<variant>"), key.try_cast("int"))
        )

    return when(
        reference.rlike("^#(/|$)"),
        aggregate(after(split(reference, "/"), lit(1)), root_schema, resolve_segment),
    )


def _forbids_additional_properties(node: Column) -> Column:
    return to_json(_get_keyword(node, "additionalProperties", "variant")).eqNullSafe(
        "false"
    )


def _find_violations(node: Column, root_schema: Column) -> Column:
    """Return a node's direct violations. Keywords that don't apply to its type evaluate to null and are skipped."""
    value = node["value"]
    reference = _get_keyword(node, "$ref", "string")
    keys = map_keys(value.try_cast("map<string,variant>"))
    items = value.try_cast("array<variant>")
    allowed_types = coalesce(
        _get_keyword(node, "type", "array<string>"),
        singleton_array(_get_keyword(node, "type", "string")),
    )

    def serialize_elements(values: Column) -> Column:
        return transform(values, lambda element: to_json(element))

    def check_keywords(types: Column) -> Column:
        number = when(types[0] == "number", value.try_cast("double"))
        quotient = try_divide(number, _get_keyword(node, "multipleOf", "double"))
        has_duplicates = array_size(
            array_distinct(serialize_elements(items))
        ) < array_size(items)
        failure_conditions = {
            "false": ~node["schema"].try_cast("boolean"),
            "$ref": reference.isNotNull()
            & _resolve_ref(reference, root_schema).isNull(),
            "type": (size(allowed_types) > 0) & ~arrays_overlap(allowed_types, types),
            "enum": ~array_contains(
                serialize_elements(_get_keyword(node, "enum", "array<variant>")),
                to_json(value),
            ),
            "const": to_json(_get_keyword(node, "const", "variant")) != to_json(value),
            "required": size(
                array_except(_get_keyword(node, "required", "array<string>"), keys)
            )
            > 0,
            "additionalProperties": _forbids_additional_properties(node)
            & exists(keys, lambda key: size(_property_subschemas(node, key)) == 0),
            "pattern": (types[0] == "string")
            & ~_try_regex_match(
                _get_keyword(node, "pattern", "string"), value.try_cast("string")
            ),
            UNSUPPORTED: _is_unsupported(node),
            "uniqueItems": when(
                _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
            ),
            "multipleOf": F.abs(quotient - rint(quotient)) > 1e-15 * F.abs(quotient),
            "exclusiveMinimum": _get_keyword(node, "exclusiveMinimum", "double")
            >= number,
            "exclusiveMaximum": _get_keyword(node, "exclusiveMaximum", "double")
            <= number,
        }
        range_checks = {
            ("minimum", "maximum"): number,
            ("minLength", "maxLength"): when(
                types[0] == "string", length(value.try_cast("string"))
            ),
            ("minItems", "maxItems"): array_size(items),
            ("minProperties", "maxProperties"): array_size(keys),
        }
        for (min_keyword, max_keyword), actual in range_checks.items():
            failure_conditions[min_keyword] = (
                _get_keyword(node, min_keyword, "double") > actual
            )
            failure_conditions[max_keyword] = (
                _get_keyword(node, max_keyword, "double") < actual
            )
        return _format_violations(node, failure_conditions)

    return when(
        value.isNotNull(), let(_infer_json_types(value), check_keywords)
    ).otherwise(array())


def _format_violations(node: Column, failure_conditions: dict[str, Column]) -> Column:
    messages = (
        when(condition, concat(node["path"], lit(f": {keyword}")))
        for keyword, condition in failure_conditions.items()
    )
    return array_compact(array(*messages))


def _infer_json_types(value: Column) -> Column:
    """Return a value's JSON Schema types. Whole numbers are both ``number`` and ``integer``."""

    def infer_from_first_char(first_char: Column) -> Column:
        non_numeric_types = (
            when(first_char == char, array(lit(type_name)))
            for char, type_name in _TYPE_BY_FIRST_CHARACTER.items()
        )
        integer_type = when(value.try_cast("double") % 1 == 0, "integer")
        return coalesce(
            *non_numeric_types, array_compact(array(lit("number"), integer_type))
        )

    return let(substring(to_json(value), 1, 1), infer_from_first_char)
