"""Link and validate tool calls, and serialize conversations as canonical JSON for training.

The inputs are four tables:

* ``messages``: ``conv_id``, ``turn``, ``role`` and ``text``;
* ``calls``: ``conv_id``, the originating ``turn``, ``call_id``, ``tool``, JSON ``arguments``, and
  ``depends_on``, the ids of its upstream calls;
* ``results``: ``conv_id``, ``call_id`` and ``content``, in any order;
* ``tools``: ``tool`` and the JSON Schema of its ``parameters``.

Only DataFrame expressions are used, and no stage needs to hold an entire conversation in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    to_json,
    try_parse_json,
    when,
    zeroifnull,
)

from lorelake.functions.arrays import (
    collect_ordered,
    sorted_distinct,
    string_array_literal,
)
from lorelake.functions.text import fingerprint, null_to_empty, sha256
from lorelake.llm.columns import null_safe_join_key
from lorelake.llm.json_values import (
    UNSUPPORTED,
    canonical,
    parse_json_strict,
    violations,
)
from lorelake.operators.frames import with_columns_evaluated_once, union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_position_in_group
from lorelake.storage.scratch import materialize, materialize_counted

ROLES = ("system", "user", "assistant")

_MAX_STACKED_STEPS = 12


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Join tool calls to their results, returning one row per conversation and call id.

    Each row has the call, its ``result``, its ``step`` and its ``problems``. ``step`` is the length of the
    call's longest dependency chain within the same turn. ``arguments`` are converted to canonical JSON,
    and ``violations`` lists where they fail the tool's schema.

    Invalid rows are kept and flagged in ``problems``, which also reports schemas that can't be applied.
    Arguments are left unchanged if they are malformed or contain a number that canonicalization would alter.
    Rows are deduplicated. Conflicting calls, results or schemas for one key resolve to the minimum value,
    and call and result conflicts are reported. A call or result without an id gets a synthetic one and
    stays unmatched. Null arguments become an empty object, a null result becomes an empty string, and a
    null ``conv_id`` is treated as its own conversation. Text is never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    call = struct(
        "turn",
        "tool",
        coalesce(canonical("arguments"), "arguments", lit("{}")).alias("arguments"),
        sorted_distinct("depends_on").alias("depends_on"),
    )
    unique_results = _deduplicate_by_id(
        results, struct(null_to_empty("content").alias("text")), "result"
    )
    joined = materialize(
        _deduplicate_by_id(calls, call, "call").join(
            unique_results.hint("shuffle_hash"), "id", "full"
        )
    )

    schemas = tools.groupBy("tool").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("schema")
    )
    schemas = materialize(
        schemas.select(
            "tool", canonical("schema").alias("schema"), lit(True).alias("declared")
        )
    )
    with_schema = lookup_join(
        joined.withColumn("tool", col("call.tool")), schemas, "tool"
    )
    validated = with_columns_evaluated_once(
        with_schema, exact=canonical("call.arguments"), node=_node_id(col("id"))
    )
    validated = validated.withColumn(
        "violations", violations(col("exact"), col("schema"))
    )
    has_call = col("call").isNotNull()
    problems = _failed_check_names(
        orphan_result=~has_call,
        missing_result=col("result").isNull(),
        conflicting_calls=col("call_conflict"),
        conflicting_results=col("result_conflict"),
        unknown_tool=has_call & col("declared").isNull(),
        malformed_schema=col("declared") & ~null_to_empty("schema").rlike("^[{tf]"),
        unsupported_schema=exists(
            "violations", lambda violation: violation.endswith(UNSUPPORTED)
        ),
        malformed_arguments=has_call
        & col("exact").isNull()
        & parse_json_strict("call.arguments").isNull(),
        inexact_number=col("exact").isNull()
        & parse_json_strict("call.arguments").isNotNull(),
        invalid_arguments=exists(
            "violations", lambda violation: ~violation.endswith(UNSUPPORTED)
        ),
        unknown_dependency=col("unknown"),
        later_dependency=col("later"),
        cyclic_dependency=col("cyclic"),
    )
    return validated.join(
        _resolve_dependencies(joined.filter(has_call)), "node", "left"
    ).select(
        "id.*",
        "call.*",
        col("result.text").alias("result"),
        zeroifnull("step").alias("step"),
        "violations",
        problems.alias("problems"),
    )


def format_conversations(
    messages: DataFrame, linked_calls: DataFrame, part_entries: int = 1024
) -> DataFrame:
    """Serialize each conversation as canonical ``json``, with counts, ``problems`` and a ``valid`` flag.

    Within a turn, calls precede the text and are ordered by step, with each step's calls followed by their
    results. Each step or text message is one entry. Conversations with more than ``part_entries`` entries
    are split into rows numbered by ``part``. A call is never separated from its result, and every part
    lists the problems of the entire conversation.

    Null text becomes an empty string, and text is never truncated. Null and unknown roles are written
    unchanged and reported. Messages without a turn and orphan results sort last. Rows are deduplicated,
    and distinct messages in the same turn are ordered by their JSON. Other columns are ignored, and empty
    input produces empty output.
    """
    role = col("role")
    turn = col("turn")
    calls = materialize(linked_calls)
    deduped = messages.select(
        "conv_id", turn, role, null_to_empty("text").alias("text")
    ).distinct()
    texts = deduped.select(
        "conv_id",
        turn,
        _serialize_message(_sorted_struct(role=role, content=col("text"))).alias(
            "json"
        ),
    )
    entries = union_all(
        [
            _serialize_steps(calls),
            texts.withColumns({"n_messages": lit(1), "n_calls": lit(0)}),
        ]
    )

    join_key = null_safe_join_key(col("conv_id")).alias("conversation")
    sort_order = [asc_nulls_last("turn"), asc_nulls_last("step"), "json"]
    numbered = with_position_in_group(
        entries.select("*", join_key), ["conversation"], sort_order, "place"
    )
    failed_checks = _failed_check_names(
        unknown_role=~null_to_empty(role).isin(*ROLES), missing_turn=turn.isNull()
    )
    failures = messages.select(join_key, explode(failed_checks)).union(
        calls.select(join_key, explode("problems"))
    )
    problems = materialize(
        failures.groupBy("conversation").agg(collect_set("col").alias("problems"))
    )

    part = expr(f"(place - 1) DIV {part_entries}").alias("part")
    parts = (
        lookup_join(numbered, problems, "conversation")
        .groupBy("conv_id", part)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_messages", "n_calls")),
            sorted_distinct(first("problems")).alias("problems"),
            concat(
                lit('{"messages":['),
                array_join(collect_ordered("json", "place"), ","),
                lit("]}"),
            ).alias("json"),
        )
    )
    return parts.withColumn("valid", col("problems") == string_array_literal())


def _serialize_steps(calls: DataFrame) -> DataFrame:
    """Serialize each step's messages as one JSON fragment. A call or result without a turn is its own step."""
    keep_raw = arrays_overlap(
        "problems", string_array_literal(["malformed_arguments", "inexact_number"])
    )
    arguments = when(keep_raw, col("arguments").cast("variant")).otherwise(
        try_parse_json("arguments")
    )
    call = _sorted_struct(
        id=col("call_id"),
        type=lit("function"),
        function=_sorted_struct(name=calls.tool, arguments=arguments),
    )
    request = _sorted_struct(role=lit("assistant"), tool_calls=array(call))
    response = _sorted_struct(
        role=lit("tool"), tool_call_id=col("call_id"), content=col("result")
    )
    serialized = when(isnotnull("arguments"), _serialize_message(request)), when(
        isnotnull("result"), _serialize_message(response)
    )
    steps = calls.groupBy(
        "conv_id", "turn", "step", when(isnull("turn"), col("call_id")).alias("alone")
    ).agg(
        array_join(
            concat(*(collect_ordered(message, "call_id") for message in serialized)),
            ",",
        ).alias("json"),
        (F.count("arguments") + F.count("result")).alias("n_messages"),
        F.count("arguments").alias("n_calls"),
    )
    return steps.drop("alone")


def _deduplicate_by_id(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Keep the minimum ``value`` per ``(conv_id, call_id)`` and flag keys with conflicting values."""
    synthetic_id = concat(lit("unnamed_"), substring(sha256(to_json(value)), 1, 16))
    call_key = struct("conv_id", coalesce("call_id", synthetic_id).alias("call_id"))
    grouped = df.select(call_key.alias("id"), value.alias(name)).groupBy("id")
    return grouped.agg(
        F.min(name).alias(name), (F.min(name) != F.max(name)).alias(f"{name}_conflict")
    )


def _node_id(call_key: Column) -> Column:
    return fingerprint(to_json(call_key))


def _resolve_dependencies(calls: DataFrame) -> DataFrame:
    """Compute the topological level (``step``) and dependency errors of each ``node`` with dependencies.

    Each iteration keeps only the edges to calls that are still blocked, so a call's step is the last iteration
    in which it is blocked. If an iteration removes no edges, only cycles and their dependents remain.
    """
    dependencies = calls.select(
        "id", "call.turn", explode("call.depends_on").alias("call_id")
    )
    dependencies = dependencies.select(
        _node_id(col("id")), "turn", _node_id(struct("id.conv_id", "call_id"))
    )
    dependencies = dependencies.toDF("node", "turn", "needs")
    known_calls = calls.select(_node_id(col("id")), "call.turn", lit(True)).toDF(
        "needs", "made_in", "known"
    )
    edges = materialize(
        lookup_join(dependencies, known_calls, "needs", keys_from=dependencies)
    )
    error_flags = (
        "known IS NULL AS unknown",
        "made_in > turn AS later",
        "false AS cyclic",
    )
    step_dfs = [edges.selectExpr("node", "0 AS step", *error_flags)]

    (pending, count), step = (
        materialize_counted(
            edges.filter("known AND made_in <=> turn").select("node", "needs")
        ),
        0,
    )
    while count:
        blocked = pending.select("node").distinct()
        previous_count = count
        step = step + 1
        pending, count = materialize_counted(
            lookup_join(pending, blocked.toDF("needs"), "needs", "semi")
        )
        step_dfs.append(
            blocked.withColumns(
                {"step": lit(step), "cyclic": lit(count == previous_count)}
            )
        )
        if count == previous_count:
            break
        if len(step_dfs) > _MAX_STACKED_STEPS:
            step_dfs = [materialize(union_all(step_dfs))]
    aggregations = (
        F.max(name).alias(name) for name in ("step", "unknown", "later", "cyclic")
    )
    return union_all(step_dfs).groupBy("node").agg(*aggregations)


def _failed_check_names(**checks: Column) -> Column:
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _serialize_message(message: Column) -> Column:
    return to_json(message, {"ignoreNullFields": "false"})
