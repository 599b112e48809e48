"""Resolve aliases to canonical technology names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from lorelake.functions.flows import name_spelling, split_at_name_boundaries
from lorelake.functions.names import FILLER_WORDS, core_form, plain_form, word_count
from lorelake.functions.text import strip
from lorelake.operators.frames import with_columns_evaluated_once, union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.substrings import find_substring_pairs
from lorelake.session import run_concurrently
from lorelake.storage.scratch import materialize

# Scores for an exact plain-form match, an exact core-form match and a core-form substring match.
PLAIN_SCORE = 100
CORE_SCORE = 95
NESTED_SCORE = 80
MIN_NESTED_HINT_LENGTH = 4


def match_hints(
    aliases: DataFrame,
    technologies: DataFrame,
    filler_words: Sequence[str] = FILLER_WORDS,
) -> DataFrame:
    """Return the best-matching canonical name for each alias with hints, marking unresolved ties as ambiguous.

    Candidates with equal scores are ranked by word count closest to the hints, then by shortest name.
    """
    return _select_best_matches(
        *_normalize_hints_and_names(aliases, technologies, filler_words)
    )


def derive_aliases(
    aliases: DataFrame,
    technologies: DataFrame,
    fragments: DataFrame,
    filler_words: Sequence[str] = FILLER_WORDS,
) -> DataFrame:
    """Build the alias table from valid configured aliases, matched hints and unambiguous flow spellings."""
    search_terms, names = _normalize_hints_and_names(
        aliases, technologies, filler_words
    )
    configured_aliases = (
        aliases.select(
            strip("alias_text").alias("alias_text"),
            strip("canonical_name").alias("canonical_name"),
        )
        .filter(col("alias_text") != "")
        .join(names.select("canonical_name"), "canonical_name")
    )
    hint_matches = _select_best_matches(search_terms, names).filter(
        col("outcome") == "matched"
    )

    unambiguous_names = (
        names.filter(length("core") >= 3)
        .groupBy("core")
        .agg(F.min("canonical_name").alias("canonical_name"), count("*").alias("names"))
        .filter(col("names") == 1)
    )
    segments = fragments.select(
        explode(split_at_name_boundaries("flow_fragment_raw")).alias("piece")
    ).distinct()
    spellings = with_columns_evaluated_once(
        segments, alias_text=name_spelling("piece")
    ).filter(length("alias_text").between(2, 80))
    spellings = with_columns_evaluated_once(
        spellings.drop("piece"), core=core_form("alias_text", filler_words)
    )
    flow_matches = lookup_join(spellings, unambiguous_names, "core", "inner")

    pairs = union_all(
        df.select("alias_text", "canonical_name")
        for df in (configured_aliases, hint_matches, flow_matches)
    )
    return pairs.filter(col("alias_text") != col("canonical_name")).distinct()


def _normalize_hints_and_names(
    aliases: DataFrame, technologies: DataFrame, filler_words: Sequence[str]
) -> list[DataFrame]:
    """Normalize the search terms (each hinted alias and its hints) and the distinct canonical names."""

    def with_normalized_forms(df: DataFrame, text_column: str) -> DataFrame:
        return materialize(
            df.withColumns(
                {
                    "plain": plain_form(text_column),
                    "core": core_form(text_column, filler_words),
                }
            )
        )

    search_terms = (
        aliases.dropna(subset=["alias_text", "hints"])
        .select(
            "alias_text",
            posexplode(array_prepend("hints", col("alias_text"))).alias(
                "index", "clue"
            ),
        )
        .withColumn("is_hint", col("index") > 0)
        .filter(~col("is_hint") | (col("clue") != ""))
    )
    names = technologies.select(
        strip("technology_name").alias("canonical_name")
    ).filter("canonical_name != ''")
    return run_concurrently(
        aliases.sparkSession,
        lambda: with_normalized_forms(search_terms, "clue"),
        lambda: with_normalized_forms(names.distinct(), "canonical_name"),
    )


def _score_candidates(search_terms: DataFrame, names: DataFrame) -> DataFrame:
    def find_exact_matches(join_key: str) -> DataFrame:
        return lookup_join(
            names,
            search_terms.select("alias_text", join_key).filter(col(join_key) != ""),
            join_key,
            "inner",
        )

    hints = search_terms.filter(
        col("is_hint") & (length("core") >= MIN_NESTED_HINT_LENGTH)
    )
    hints = hints.select("alias_text", col("core").alias("hint_core"))
    core_pairs = find_substring_pairs(
        hints.select("hint_core").distinct(), names.select("core").distinct()
    )
    substring_matches = lookup_join(
        names,
        materialize(lookup_join(core_pairs, hints, "hint_core", "inner")),
        "core",
        "inner",
    )

    matches_by_score = {
        PLAIN_SCORE: find_exact_matches("plain"),
        CORE_SCORE: find_exact_matches("core"),
        NESTED_SCORE: substring_matches,
    }
    return union_all(
        matches.select(
            "alias_text", "canonical_name", "core", lit(score).alias("score")
        )
        for score, matches in matches_by_score.items()
    )


def _select_best_matches(search_terms: DataFrame, names: DataFrame) -> DataFrame:
    num_words = word_count("core")
    target_word_counts = search_terms.groupBy("alias_text").agg(
        coalesce(F.min(when(col("is_hint"), num_words)), F.min(num_words)).alias(
            "target_words"
        )
    )
    # Pre-aggregate tied candidates before grouping by alias, to limit skew from aliases that match many names.
    candidate_groups = (
        _score_candidates(search_terms, names)
        .groupBy(
            "alias_text",
            "score",
            num_words.alias("words"),
            length("canonical_name").alias("length"),
        )
        .agg(
            F.min("canonical_name").alias("first"),
            F.max("canonical_name").alias("last"),
        )
    )
    sort_keys = [
        -col("score"),
        F.abs(col("words") - col("target_words")),
        col("length"),
    ]
    best_matches = (
        target_word_counts.join(candidate_groups, "alias_text", "left")
        .groupBy("alias_text")
        .agg(
            F.max("score").alias("score"),
            F.min(struct(*sort_keys, "first"))["first"].alias("first"),
            F.max(struct(*(-key for key in sort_keys), "last"))["last"].alias("last"),
        )
    )
    is_unique = col("first") == col("last")
    return best_matches.select(
        "alias_text",
        when(col("score").isNull(), "none")
        .when(is_unique, "matched")
        .otherwise("ambiguous")
        .alias("outcome"),
        when(is_unique, col("first")).alias("canonical_name"),
        "score",
    )
