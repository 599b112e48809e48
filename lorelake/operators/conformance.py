"""Conform chunks to the canonical search schema, resolving every name to a dimension id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from lorelake.functions.arrays import null_to_empty_array, sorted_distinct
from lorelake.functions.text import strip
from lorelake.operators.companies import company_key
from lorelake.operators.frames import union_all
from lorelake.operators.gold import DIRECT, INDIRECT, build_architecture_dimension
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize

_ARRAY_FIELDS = ("technology_ids", "category", "company", "architecture_layer")


def conform_chunks(
    chunks: DataFrame,
    technologies: DataFrame,
    categories: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return each chunk with sorted id arrays, parallel name arrays and any ``unmatched`` values.

    Technologies are matched by id, categories and layers by exact name, and companies by company key.
    Duplicate category names resolve to the lowest-numbered id. Nothing is inferred from the content.
    """
    min_category_id = F.min(struct(length("category_id"), "category_id"))[
        "category_id"
    ].alias("category_id")
    dimensions = (
        technologies.select("technology_id", "technology_id", "technology_name"),
        categories.groupBy("category_name")
        .agg(min_category_id)
        .select("category_name", "category_id", "category_name"),
        companies.select("company_key", "company_id", "company_name"),
        build_architecture_dimension(chunks.sparkSession).select(
            "layer_name", "layer_name", "layer_name"
        ),
    )
    dimension_lookup = union_all(
        dimension.toDF("key", "id", "name").withColumn("list", lit(field))
        for field, dimension in zip(_ARRAY_FIELDS, dimensions)
    )

    field_structs = (
        struct(lit(field), sorted_distinct(transform(field, strip)))
        for field in _ARRAY_FIELDS
    )
    elements = chunks.select(
        "chunk_id", inline(array(*field_structs)).alias("list", "elements")
    )
    elements = elements.select(
        "chunk_id", "list", explode("elements").alias("element")
    ).withColumn(
        "key",
        when(col("list") == "company", company_key("element")).otherwise(
            col("element")
        ),
    )

    def collect_sorted_set(value: Column, condition: Column) -> Column:
        return sort_array(collect_set(when(condition, value)))

    is_matched = col("id").isNotNull()
    matches = (
        lookup_join(elements, materialize(dimension_lookup), ["list", "key"])
        .groupBy("chunk_id")
        .agg(
            *(
                collect_sorted_set(
                    struct("id", "name"), is_matched & (col("list") == field)
                ).alias(field)
                for field in _ARRAY_FIELDS
            ),
            collect_sorted_set(concat_ws(":", "list", "element"), ~is_matched).alias(
                "unmatched"
            ),
        )
    )

    ids_and_names = (
        null_to_empty_array(f"{field}.{attribute}").alias(f"{entity}_{attribute}s")
        for entity, field in zip(("technology", "category", "company"), _ARRAY_FIELDS)
        for attribute in ("id", "name")
    )
    evidence_type = upper(strip("evidence_type"))
    return (
        chunks.drop(*_ARRAY_FIELDS)
        .join(matches, "chunk_id", "left")
        .select(
            "chunk_id",
            "content",
            "source_id",
            *ids_and_names,
            null_to_empty_array("architecture_layer.name").alias("architecture_layers"),
            when(evidence_type.isin(DIRECT, INDIRECT), evidence_type).alias(
                "evidence_type"
            ),
            null_to_empty_array("unmatched").alias("unmatched"),
        )
    )
