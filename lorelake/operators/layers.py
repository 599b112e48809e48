"""Architecture layers: merge manual and inferred assignments, and build the explorer and drilldown views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from lorelake.functions.names import bare_form
from lorelake.functions.numbers import parse_integer
from lorelake.functions.text import strip, strip_to_null
from lorelake.operators.frames import rollup, union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.substrings import find_substring_pairs
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize

UNMAPPED = "Unmapped"
HIERARCHY = ("category_name", "architecture_layer", "technology_name")


def layer_mapping(
    layer_sheet: DataFrame, chunks: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Return one row per known technology and layer, using the last sheet row and falling back to chunks."""
    key_columns = ("technology_id", "architecture_layer")
    evidence = strip_to_null("evidence_type").alias("evidence_type")
    layer_order = parse_integer(strip("layer_order")).alias("layer_order")
    explicit = layer_sheet.select(
        *key_columns, struct("sheet_row", layer_order, evidence).alias("sheet")
    )
    inferred = chunks.withColumn("technology_id", explode("technology_ids")).select(
        "technology_id",
        explode("architecture_layer").alias("architecture_layer"),
        struct("chunk_id", evidence).alias("chunk"),
    )
    merged = (
        union_all([explicit, inferred])
        .withColumns({name: strip(name) for name in key_columns})
        .filter((col("technology_id") != "") & (col("architecture_layer") != ""))
        .groupBy(*key_columns)
        .agg(F.max("sheet").alias("sheet"), F.min("chunk").alias("chunk"))
    )
    is_explicit = col("sheet").isNotNull()
    return lookup_join(
        merged, technologies.select("technology_id"), "technology_id", "semi"
    ).select(
        *key_columns,
        "sheet.layer_order",
        when(is_explicit, col("sheet.evidence_type"))
        .otherwise(col("chunk.evidence_type"))
        .alias("evidence_type"),
        when(is_explicit, "sheet").otherwise("chunk").alias("mapping_origin"),
    )


def match_sheet_names(layer_sheet: DataFrame, technologies: DataFrame) -> DataFrame:
    """Resolve each sheet row to a technology by normalised name: an exact match, else a unique substring match."""
    latest_id = F.max(struct("technology_key", "technology_id"))["technology_id"].alias(
        "technology_id"
    )
    catalogue = technologies.groupBy(bare_form("technology_name").alias("known")).agg(
        latest_id
    )
    sheet_names = layer_sheet.select(
        "sheet_row", bare_form("technology_name").alias("form")
    )
    catalogue, sheet_names = run_concurrently(
        sheet_names.sparkSession,
        lambda: materialize(catalogue),
        lambda: materialize(sheet_names),
    )

    exact_matches = catalogue.filter("known != ''").selectExpr(
        "known AS form", "'exact' AS match_kind", "technology_id"
    )
    unmatched_names = materialize(
        sheet_names.select("form")
        .filter("form != ''")
        .distinct()
        .join(exact_matches, "form", "anti")
    )
    candidates = (
        find_substring_pairs(unmatched_names, catalogue.select("known"))
        .groupBy("form")
        .agg(F.min("known").alias("known"), (count("*") == 1).alias("alone"))
    )
    substring_matches = lookup_join(
        materialize(candidates), catalogue, "known", "inner"
    ).select(
        "form",
        when(col("alone"), "contained").otherwise("ambiguous").alias("match_kind"),
        when(col("alone"), col("technology_id")).alias("technology_id"),
    )
    matched = lookup_join(
        sheet_names, exact_matches.unionByName(substring_matches), "form"
    ).fillna({"match_kind": "none"})
    return matched.select("sheet_row", "match_kind", "technology_id")


def technology_explorer(
    technologies: DataFrame,
    mapping: DataFrame,
    categories: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return each technology with its top-ranked layer, optionally filtered by category or source."""
    for column, allowed_values in (
        ("category_name", categories),
        ("source_id", sources),
    ):
        if allowed_values is not None:
            technologies = technologies.filter(col(column).isin(list(allowed_values)))
    sort_key = struct(
        col("layer_order").isNull(),
        "layer_order",
        "architecture_layer",
        "evidence_type",
    )
    best_layers = mapping.groupBy("technology_id").agg(F.min(sort_key).alias("best"))
    return technologies.join(best_layers, "technology_id", "left").select(
        "technology_key",
        "technology_id",
        "technology_name",
        "category_name",
        coalesce("best.architecture_layer", lit(UNMAPPED)).alias("architecture_layer"),
        "best.layer_order",
        "best.evidence_type",
        "source_id",
    )


def build_drilldown(explorer: DataFrame) -> DataFrame:
    """Roll up technology counts and layer coverage at every level of the hierarchy, including the grand total."""
    levels = rollup(
        explorer.withColumn(
            "mapped_layer", nullif("architecture_layer", lit(UNMAPPED))
        ),
        HIERARCHY,
        "technology_count",
        mapped_count=count("mapped_layer"),
        layer_count=count_distinct("mapped_layer"),
    )
    return levels.select(col("depth").alias("drill_level"), "*").drop("depth")
