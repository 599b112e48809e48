"""Silver layer: cleaned claims and relations whose names are resolved to canonical technologies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from lorelake.functions.flows import plain_arrow_pieces
from lorelake.functions.names import claim_key
from lorelake.functions.text import empty_to_null
from lorelake.operators.joins import lookup_join
from lorelake.storage.scratch import materialize

DEFAULT_SOURCE = "SRC001"
AMBIGUOUS = "ambiguous_flow_fragment"
OBSERVATION_KEY = ("name_key", "category_raw", "evidence_type", "source_id")

_CLAIM_CONTEXT = OBSERVATION_KEY[1:]


def source_or_default() -> Column:
    """Return ``source_id``, falling back to ``DEFAULT_SOURCE`` when it is null."""
    return coalesce("source_id", lit(DEFAULT_SOURCE)).alias("source_id")


def alias_keys(aliases: DataFrame) -> DataFrame:
    """Map each alias key to its canonical name, taking the lexicographically smallest if several are configured."""
    return (
        aliases.select(
            claim_key("alias_text").alias("name_key"),
            trim("canonical_name").alias("canonical_name"),
        )
        .filter((col("name_key") != "") & (col("canonical_name") != ""))
        .groupBy("name_key")
        .agg(F.min("canonical_name").alias("canonical_name"))
    )


def resolve_claims(bronze_technology: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per distinct technology name, category, evidence type and source.

    Within each group, spellings that share a key are deduplicated to the first one extracted.
    Spellings that match an alias are replaced with its canonical name.
    """
    claims = bronze_technology.select(
        "extract_record_id",
        trim("technology_raw").alias("spelling"),
        trim("category_raw").alias("category_raw"),
        upper(trim("evidence_type")).alias("evidence_type"),
        source_or_default(),
    ).filter(col("spelling") != "")
    alias_lookup = alias_keys(aliases).withColumn(
        "canonical_key", claim_key("canonical_name")
    )

    # Grouping aliases by their canonical key co-locates all rows that can resolve to the same
    # name, so one shuffle is enough. The alias configuration bounds the size of the collected set.
    first_unaliased = F.min(
        when(col("canonical_name").isNull(), struct("extract_record_id", "spelling"))
    )
    groups = (
        lookup_join(
            claims.withColumn("name_key", claim_key("spelling")),
            alias_lookup,
            "name_key",
        )
        .groupBy(coalesce("canonical_key", "name_key"), *_CLAIM_CONTEXT)
        .agg(
            collect_set("canonical_name").alias("canonical"),
            first_unaliased["spelling"].alias("plain"),
        )
    )
    name = explode(array_union("canonical", array("plain"))).alias("technology_name")
    status = when(
        array_contains("canonical", col("technology_name")), "alias_resolved"
    ).otherwise("normalized_raw")
    return (
        groups.select(name, *_CLAIM_CONTEXT, "canonical")
        .dropna(subset="technology_name")
        .select("technology_name", *_CLAIM_CONTEXT, status.alias("resolution_status"))
    )


def with_technology_ids(claims: DataFrame, technologies: DataFrame) -> DataFrame:
    """Add ``technology_id`` to resolved claims by looking up their name in the technology dimension."""
    id_lookup = technologies.select("technology_name", "technology_id")
    return lookup_join(claims, id_lookup, "technology_name").select(
        "technology_id", *claims.columns
    )


def resolve_single_arrow_relations(
    bronze_relation: DataFrame, aliases: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Resolve the source and target of the fragments that have exactly one arrow.

    Unresolved rows are kept without guessing a match: other fragments are marked as ambiguous, and
    endpoints that match no technology have a null id.
    """
    segments = plain_arrow_pieces("flow_text")
    fragments = (
        bronze_relation.select(
            source_or_default(),
            "extract_record_id",
            trim("flow_fragment_raw").alias("flow_text"),
        )
        .filter(col("flow_text") != "")
        .withColumn("ends", when(size(segments) == 2, segments))
        .withColumns({"source": get("ends", 0), "target": get("ends", 1)})
    )
    raw_names = (
        fragments.select(explode("ends").alias("piece"))
        .distinct()
        .withColumn("name_key", claim_key("piece"))
    )
    canonical_names = lookup_join(raw_names, alias_keys(aliases), "name_key").select(
        "piece", coalesce("canonical_name", "piece").alias("technology_name")
    )
    resolved = lookup_join(
        canonical_names,
        technologies.select("technology_name", "technology_id"),
        "technology_name",
    )
    resolved = materialize(resolved.select("piece", "technology_name", "technology_id"))

    relations = fragments.drop("ends")
    endpoint_columns = []
    for role in ("source", "target"):
        endpoint_columns += [f"{role}_technology_name", f"{role}_technology_id"]
        relations = lookup_join(
            relations,
            resolved.toDF(role, *endpoint_columns[-2:]),
            role,
            keys_from=fragments,
        )

    status = (
        when(col("source").isNull(), AMBIGUOUS)
        .when(
            col("source_technology_id").isNull() | col("target_technology_id").isNull(),
            "unresolved_technology",
        )
        .otherwise("resolved")
    )
    return relations.select(
        "source_id",
        "extract_record_id",
        "flow_text",
        *endpoint_columns,
        status.alias("resolution_status"),
    )


def apply_layer_rules(technologies: DataFrame, layer_rules: DataFrame) -> DataFrame:
    """Return one row per technology and layer matched by exact name, or one unresolved row if no rule matches."""
    rules = layer_rules.select(
        col("canonical_name").alias("technology_name"), "layer_code", "layer_name"
    ).distinct()
    return technologies.join(rules, "technology_name", "left").select(
        "technology_id",
        "technology_name",
        "layer_code",
        "layer_name",
        when(col("layer_code").isNull(), "unresolved")
        .otherwise("resolved_rule")
        .alias("resolution_status"),
    )


def select_unresolved_companies(bronze_company_usecase: DataFrame) -> DataFrame:
    """Keep candidate company rows as unresolved. They have no company field, so no id is assigned."""
    return bronze_company_usecase.drop(
        "company_resolution_status", "usecase_resolution_status"
    ).withColumn("resolution_status", lit("no_dedicated_company_field"))


def extract_observations(bronze_technology: DataFrame) -> DataFrame:
    """Return the claim key and ingest date of each row that names a technology, with ``delivered_rows`` set to 1."""
    return bronze_technology.filter(trim("technology_raw") != "").select(
        claim_key("technology_raw").alias("name_key"),
        empty_to_null(trim("category_raw")).alias("category_raw"),
        upper(empty_to_null(trim("evidence_type"))).alias("evidence_type"),
        coalesce(empty_to_null(trim("source_id")), lit(DEFAULT_SOURCE)).alias(
            "source_id"
        ),
        "ingest_date",
        lit(1).cast("bigint").alias("delivered_rows"),
    )


def daily_sightings(bronze_technology: DataFrame) -> DataFrame:
    """Count the delivered rows per distinct claim and ingest date."""
    grouped = extract_observations(bronze_technology).groupBy(
        *OBSERVATION_KEY, "ingest_date"
    )
    return grouped.agg(count("*").alias("delivered_rows"))


def aggregate_claim_observations(changes: DataFrame) -> DataFrame:
    """Sum signed :func:`daily_sightings` per claim, keeping daily counts in ``dates`` so they can be retracted."""
    net_count = F.sum(col("sign") * col("delivered_rows")).alias("delivered_rows")
    daily_counts = (
        changes.repartition(*OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY, "ingest_date")
        .agg(net_count)
    )
    return (
        daily_counts.filter("delivered_rows != 0")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
            F.sum("delivered_rows").alias("delivered_rows"),
            sort_array(collect_list(struct("ingest_date", "delivered_rows"))).alias(
                "dates"
            ),
        )
    )


def merge_claim_sightings(sightings: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_claim_observations` rows into one per claim, dropping claims whose counts cancel out."""
    return aggregate_claim_observations(
        sightings.select(*OBSERVATION_KEY, inline("dates"), lit(1).alias("sign"))
    )
