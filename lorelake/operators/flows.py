"""Extract directed technology relations from free-text flows such as ``A → B/C → D``.

Stages repeat heavily across flows, so each distinct stage is searched once and joined back to the
fragments by fingerprint.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from lorelake.functions.flows import clean_flow, flow_stages
from lorelake.functions.text import fingerprint, null_to_empty, strip
from lorelake.operators.frames import with_columns_evaluated_once
from lorelake.operators.gold import as_flow_facts
from lorelake.operators.joins import lookup_join
from lorelake.operators.substrings import find_mentions
from lorelake.storage.scratch import materialize

MIN_NAME_LENGTH = 3
MIN_ALIAS_LENGTH = 2
PREVIEW_LENGTH = 500


def build_flow_terms(technologies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return lower-case names and aliases as search terms, paired with every technology id they map to."""
    names = technologies.select("technology_id", "technology_name")
    alias_terms = aliases.select(
        strip("canonical_name").alias("technology_name"),
        strip("alias_text").alias("term"),
    )
    by_name = names.withColumn("term", strip("technology_name")).filter(
        length("term") >= MIN_NAME_LENGTH
    )
    by_alias = lookup_join(
        names,
        alias_terms.filter(length("term") >= MIN_ALIAS_LENGTH),
        "technology_name",
        "inner",
    )
    return by_name.unionByName(by_alias).select(
        lower("term").alias("term"), "technology_id"
    )


def build_flow_dictionary(technologies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Materialize one row per term from :func:`build_flow_terms`, keeping the smallest technology id."""
    grouped_terms = build_flow_terms(technologies, aliases).groupBy("term")
    return materialize(grouped_terms.agg(F.min("technology_id").alias("technology_id")))


@dataclass(frozen=True)
class MinedFlows:
    """Materialized flow fragments, split into stages, and the technologies that each stage mentions."""

    fragments: DataFrame
    stages: DataFrame

    def mentions(self) -> DataFrame:
        """Return one row per distinct stage and technology, numbered from left to right."""
        return self.stages.select(
            "stage_text", posexplode("mentions").alias("index", "mention")
        ).select(
            "stage_text",
            (col("index") + 1).alias("mention_number"),
            col("mention.value").alias("technology_id"),
            col("mention.term").alias("matched_term"),
        )

    def edges(self) -> DataFrame:
        """Return distinct edges per source from each technology in a stage to each in the next, excluding self-loops."""
        technology_pairs = self._handovers.select(
            explode("senders").alias("source_technology_id"), "receivers", "source_id"
        ).select(
            "source_technology_id",
            explode("receivers").alias("target_technology_id"),
            "source_id",
        )
        return as_flow_facts(
            technology_pairs.filter(
                col("source_technology_id") != col("target_technology_id")
            ).distinct()
        )

    def unresolved(self) -> DataFrame:
        """Return the fragments that produce no edge, with a reason and a text preview for curators."""
        resolved_pairs = self._handovers.filter(
            size(array_union("senders", "receivers")) > 1
        )
        reason = (
            when(col("flow") == "", "EMPTY_FLOW")
            .when(size("stages") < 2, "NO_EXPLICIT_DIRECTION")
            .otherwise("NO_ADJACENT_TECHNOLOGY_PAIR")
        )
        preview = left("flow", lit(PREVIEW_LENGTH))
        candidates = self.fragments.select(
            "flow_key",
            "source_id",
            "extract_record_id",
            reason.alias("reason"),
            preview.alias("flow_text"),
        )
        return lookup_join(
            candidates,
            materialize(resolved_pairs.select("flow_key").distinct()),
            "flow_key",
            "anti",
        ).drop("flow_key")

    @cached_property
    def _handovers(self) -> DataFrame:
        """Materialized pairs of adjacent stages that both mention technologies.

        Each row has the source id, flow key, and upstream (``senders``) and downstream (``receivers``) technology ids.
        """
        id_columns = ("source_id", "flow_key")
        keyed = with_columns_evaluated_once(
            self.fragments, keys=transform("stages", fingerprint)
        )
        stage_pairs = keyed.select(
            *id_columns, "keys", posexplode("keys").alias("index", "here")
        )
        stage_pairs = stage_pairs.select(
            *id_columns, "here", get("keys", col("index") + 1).alias("next")
        ).dropna(subset="next")
        stage_technologies = self.stages.select("stage_key", "mentions.value")
        upstream_matches = lookup_join(
            stage_pairs,
            stage_technologies.toDF("here", "senders"),
            "here",
            "inner",
            keys_from=stage_pairs,
        ).drop("here")
        matched_pairs = lookup_join(
            upstream_matches,
            stage_technologies.toDF("next", "receivers"),
            "next",
            "inner",
            keys_from=stage_pairs,
        )
        return materialize(matched_pairs.drop("next"))


def mine_flows(bronze_relation: DataFrame, dictionary: DataFrame) -> MinedFlows:
    """Split the fragments into stages and match them against the terms from :func:`build_flow_dictionary`."""
    fragments = materialize(
        with_columns_evaluated_once(
            bronze_relation, flow=clean_flow("flow_fragment_raw")
        ).select(
            strip(null_to_empty("source_id")).alias("source_id"),
            strip(null_to_empty("extract_record_id")).alias("extract_record_id"),
            "flow",
            fingerprint("flow").alias("flow_key"),
            flow_stages("flow").alias("stages"),
        )
    )
    stages = fragments.select(explode("stages").alias("stage_text")).distinct()
    stages = materialize(stages.withColumn("stage_key", fingerprint("stage_text")))

    texts = stages.selectExpr("stage_key AS key", "lower(stage_text) AS text")
    mentions = find_mentions(
        texts, dictionary.withColumnRenamed("technology_id", "value")
    )
    return MinedFlows(
        fragments,
        materialize(stages.join(mentions.toDF("stage_key", "mentions"), "stage_key")),
    )
