"""Profile raw flows to diagnose resolution failures and identify missing aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lorelake.functions.flows import ARROWS, SEPARATORS, clean_flow, tokenize_flow
from lorelake.functions.text import fingerprint
from lorelake.operators.frames import combine_summaries
from lorelake.operators.substrings import find_terms
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize


def profile_patterns(bronze_relation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Count the fragments containing each arrow and separator, and those that mention technologies."""
    name_terms = technologies.groupBy(lower("technology_name").alias("term")).agg(
        F.min("technology_id").alias("id")
    )
    flows, terms = run_concurrently(
        bronze_relation.sparkSession,
        lambda: materialize(_count_by_flow(bronze_relation)),
        lambda: materialize(name_terms),
    )
    flow = col("flow")
    pattern_conditions = {
        "all_rows": lit(True),
        **{delimiter: flow.contains(delimiter) for delimiter in ARROWS + SEPARATORS},
        "any_arrow": greatest(*(flow.contains(arrow) for arrow in ARROWS)),
    }

    # Names match at their first occurrence, longest name first. The longest always matches, so a second
    # match exists if and only if another name's first occurrence does not overlap it.
    matched_flows = (
        find_terms(
            flows.select(
                fingerprint(flow).alias("flow_key"), "copies", lower(flow).alias("text")
            ),
            terms,
        )
        .groupBy("flow_key", "copies", "id", (-length("term")).alias("brevity"))
        .agg(F.min("start").alias("start"), F.min("end").alias("end"))
        .groupBy("flow_key", "copies")
        .agg(
            F.min(struct("brevity", "id", "start", "end")).alias("longest"),
            F.min("end").alias("first_end"),
            F.max("start").alias("last_start"),
        )
    )
    has_second_match = (col("first_end") <= col("longest.start")) | (
        col("last_start") >= col("longest.end")
    )
    match_conditions = {
        "one_or_more_matches": lit(True),
        "two_or_more_matches": has_second_match,
    }

    counts = (
        df.agg(
            *(
                zeroifnull(F.sum(when(condition, col("copies")))).alias(name)
                for name, condition in conditions.items()
            )
        )
        for df, conditions in (
            (flows, pattern_conditions),
            (matched_flows, match_conditions),
        )
    )
    return combine_summaries(*counts).unpivot([], None, "metric", "row_count")


def find_unmatched_tokens(
    bronze_relation: DataFrame, technologies: DataFrame, top_n: int = 40
) -> DataFrame:
    """The ``top`` most frequent flow tokens that are no technology name, with example flows."""
    technology_names = technologies.select(
        lower("technology_name").alias("name")
    ).distinct()
    top_tokens = (
        _count_by_flow(bronze_relation)
        .withColumn("token", explode(tokenize_flow("flow")))
        .filter(length("token") >= 2)
        .groupBy("token")
        .agg(
            F.sum("copies").alias("occurrences"),
            array_distinct(array(F.min("flow"), F.max("flow"))).alias("example_flows"),
        )
        .join(technology_names, lower("token") == col("name"), "anti")
        .orderBy(desc("occurrences"), "token")
        .limit(top_n)
    )
    ranking = sort_array(collect_list(struct(-col("occurrences"), *top_tokens.columns)))
    return top_tokens.select(posexplode(ranking).alias("index", "entry")).select(
        (col("index") + 1).alias("token_rank"),
        *(f"entry.{name}" for name in top_tokens.columns),
    )


def _count_by_flow(bronze_relation: DataFrame) -> DataFrame:
    return bronze_relation.groupBy(clean_flow("flow_fragment_raw").alias("flow")).agg(
        count("*").alias("copies")
    )
