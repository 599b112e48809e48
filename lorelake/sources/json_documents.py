"""Parser for workspace chunk files (JSON Lines) that handles schema drift in field names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    inline,
    posexplode,
    schema_of_variant,
    size,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from lorelake.errors import require
from lorelake.functions.arrays import string_array_literal
from lorelake.functions.text import strip_bom, is_blank, empty_to_null, strip
from lorelake.operators.frames import with_columns_evaluated_once
from lorelake.sources.workspace import CHUNKS_PATH, filter_files_by_path

# Known aliases for each field, in order of precedence.
LIST_FIELDS = {
    "technology_ids": ("technology_ids", "technology_id", "technologyIds"),
    "architecture_layers": (
        "architecture_layers",
        "architecture_layer",
        "architectureLayers",
        "architectureLayer",
    ),
    "companies": ("company_names", "company", "companyNames"),
}
EVIDENCE_FIELDS = ("evidence_type", "evidenceType")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_chunk_lines(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse chunk files into one row per non-blank line, normalizing list fields to string arrays.

    A line that isn't exactly one JSON object is flagged ``malformed`` and has null fields, or
    raises :class:`GateError` if ``strict`` is set.
    """
    exploded_lines = posexplode(split(strip_bom("content"), r"\r?\n")).alias(
        "index", "line"
    )
    lines_df = (
        filter_files_by_path(files_df, CHUNKS_PATH)
        .select("source_id", exploded_lines)
        .filter(~is_blank("line"))
    )
    parsed_df = _with_parsed_chunk(lines_df)
    chunk = col("chunk")
    field_exprs = {
        "chunk_id": _text(chunk["chunk_id"]),
        **{
            field: coalesce(
                *(_texts(chunk[name]) for name in aliases), string_array_literal()
            )
            for field, aliases in LIST_FIELDS.items()
        },
        "evidence_type": upper(
            strip(
                coalesce(
                    *(empty_to_null(_text(chunk[name])) for name in EVIDENCE_FIELDS)
                )
            )
        ),
    }
    chunks_df = parsed_df.select(
        "source_id",
        (col("index") + 1).alias("line_number"),
        "malformed",
        *(
            when(~col("malformed"), expr).alias(field)
            for field, expr in field_exprs.items()
        ),
    )
    if strict:
        malformed_row = (
            chunks_df.filter("malformed").select("source_id", "line_number").first()
        )
        require(malformed_row is None, f"malformed chunk line: {malformed_row}")
    return chunks_df


def _with_parsed_chunk(lines_df: DataFrame) -> DataFrame:
    """Add a ``chunk`` struct holding the known fields as variants, and a ``malformed`` flag.

    The JSON parser ignores content after the first value. To detect it, each line is wrapped in an array
    between two sentinels derived from its hash, and is valid only if exactly one object is parsed between them.
    """
    field_names = (
        "chunk_id",
        *EVIDENCE_FIELDS,
        *(name for aliases in LIST_FIELDS.values() for name in aliases),
    )
    wrapper_schema = f"items array<struct<{', '.join(f'{name}: variant' for name in field_names)}>>, corrupt string"
    sentinel = xxhash64("line").cast("string")
    wrapped_json = format_string(
        '{"items":[{"chunk_id":"%s"},%s,{"chunk_id":"%s"}]}', sentinel, "line", sentinel
    )
    parsed_df = lines_df.select(
        "*",
        inline(array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )

    items = [get("items", index) for index in range(3)]
    is_single_value = (
        (size("items") == 3)
        & (_text(items[0]["chunk_id"]) == sentinel)
        & (_text(items[2]["chunk_id"]) == sentinel)
    )
    is_valid = is_single_value & items[1].isNotNull() & col("corrupt").isNull()
    return with_columns_evaluated_once(
        parsed_df, chunk=items[1], malformed=~is_valid.eqNullSafe(True)
    )


def _text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _texts(value: Column) -> Column:
    """Return the trimmed, non-blank strings in an array or string variant, or null for any other type."""
    array_values = transform(
        value.try_cast("array<variant>"), lambda element: strip(_text(element))
    )
    scalar_value = strip(_text(value))
    return when(scalar_value != "", array(scalar_value)).otherwise(
        F.filter(array_values, lambda text: text != "")
    )
