"""Build the company dimension and company-technology usage facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from lorelake.functions.flows import cell_items
from lorelake.functions.text import fingerprint, null_to_empty
from lorelake.operators.frames import top_per_group, union_all
from lorelake.operators.gold import DIRECT, INDIRECT
from lorelake.operators.joins import lookup_join
from lorelake.operators.ordinals import with_stable_id
from lorelake.operators.substrings import find_phrases
from lorelake.storage.scratch import materialize

# Stripped from company keys because sources include them inconsistently.
LEGAL_SUFFIXES = ("co", "corp", "inc", "ltd")

# Evidence type assigned to the technologies found in each cell of a source row.
CELL_EVIDENCE_TYPES = {
    "category_raw": DIRECT,
    "direct_cell_raw": DIRECT,
    "flow_cell_raw": DIRECT,
    "indirect_cell_raw": INDIRECT,
}

# Words may contain +, # and non-trailing dots, so C++, C# and .NET stay intact while "Inc." becomes "inc".
_WORD_PATTERN = r"(?:\.?[\p{L}\p{N}+#]++)++"
_IS_HEADING = "cell = 'category_raw'"


def company_key(name: Column | str) -> Column:
    """Return the normalised company name without trailing legal suffixes, or an empty string if nothing remains."""
    return regexp_replace(
        _normalise_words(name),
        rf"(?:(?:\A| )(?:{'|'.join(LEGAL_SUFFIXES)})(?= |\z))++\z",
        "",
    )


def build_company_dimension(use_cases: DataFrame) -> DataFrame:
    """Return one row per company key in ``use_cases``, with its most common spelling and industry."""
    keyed = use_cases.withColumn("company_key", company_key("company_name")).filter(
        "company_key != ''"
    )

    def get_most_common(column: str) -> DataFrame:
        counts = keyed.dropna(subset=column).groupBy("company_key", column).count()
        return top_per_group(
            counts, "company_key", [desc("count"), column], 1, "place"
        ).select("company_key", column)

    companies = get_most_common("company_name").join(
        get_most_common("industry"), "company_key", "left"
    )
    return with_stable_id(companies, ["company_key"], "company_id", "COM")


def extract_item_mentions(
    source_rows: DataFrame, companies: DataFrame, terms: DataFrame
) -> DataFrame:
    """Materialize the cell items that contain a mention, with their matched ``companies`` and ``technologies``.

    Company keys and technology ``terms`` match on whole words, and a key takes precedence over an identical term.
    A phrase that maps to several technologies consumes its span but yields no id. Only known companies are matched.
    """
    company_phrases = companies.selectExpr("company_key AS phrase", "company_id")
    phrases = union_all(
        [
            company_phrases,
            terms.select(_normalise_words("term").alias("phrase"), "technology_id"),
        ]
    ).filter("phrase != ''")
    unambiguous_id = when(
        F.min("technology_id") == F.max("technology_id"), F.min("technology_id")
    )
    prefixed_id = coalesce(
        concat(lit("c"), F.min("company_id")), concat(lit("t"), unambiguous_id), lit("")
    )
    phrases = materialize(phrases.groupBy("phrase").agg(prefixed_id.alias("value")))

    cells = array(
        *(
            struct(lit(cell).alias("cell"), cell_items(cell).alias("items"))
            for cell in CELL_EVIDENCE_TYPES
        )
    )
    row_key = fingerprint(to_json(struct("source_id", *CELL_EVIDENCE_TYPES))).alias(
        "row"
    )
    items = (
        source_rows.select("source_id", row_key, inline(cells))
        .withColumn("item", explode("items"))
        .drop("items")
    )
    items = materialize(
        items.withColumn("text", _normalise_words("item")).withColumn(
            "key", fingerprint("text")
        )
    )

    def extract_ids(prefix: str) -> Column:
        matching_values = F.filter("values", lambda value: value.startswith(prefix))
        return transform(matching_values, lambda value: substr(value, lit(2)))

    mentions = materialize(
        find_phrases(materialize(items.select("key", "text").distinct()), phrases)
    )
    mentioned_ids = mentions.select(
        "key",
        extract_ids("c").alias("companies"),
        extract_ids("t").alias("technologies"),
    )
    return materialize(
        lookup_join(items.drop("text"), mentioned_ids, "key", "inner").drop("key")
    )


def company_uses(items: DataFrame) -> DataFrame:
    """Derive distinct company-technology usage facts from the output of :func:`extract_item_mentions`.

    A company is linked to the technologies in its item, or in the whole row if it appears in the category cell.
    ``use_case`` is the item that mentions the technology.
    """
    heading_companies = (
        _explode_companies(items.filter(_IS_HEADING))
        .select("row", "company_id")
        .distinct()
    )
    claims = items.withColumn("technology_id", explode("technologies"))
    evidence_type = coalesce(
        *(
            when(col("cell") == cell, evidence)
            for cell, evidence in CELL_EVIDENCE_TYPES.items()
        )
    )
    usages = union_all(
        [
            _explode_companies(claims),
            lookup_join(
                claims, materialize(heading_companies), "row", "inner", keys_from=items
            ),
        ]
    )
    return usages.select(
        "company_id",
        "technology_id",
        "source_id",
        evidence_type.alias("evidence_type"),
        col("item").alias("use_case"),
    ).distinct()


def idle_mentions(items: DataFrame) -> DataFrame:
    """Return the company mentions that produce no fact in :func:`company_uses`, for manual review."""
    company_only = _explode_companies(items.filter(size("technologies") == 0))
    rows_with_technologies = (
        items.filter(size("technologies") > 0).select("row").distinct()
    )
    unmatched = company_only.filter(f"NOT {_IS_HEADING}").unionByName(
        lookup_join(
            company_only.filter(_IS_HEADING), rows_with_technologies, "row", "anti"
        )
    )
    return unmatched.select("company_id", "source_id", "cell", "item").distinct()


def _explode_companies(items: DataFrame) -> DataFrame:
    return items.withColumn("company_id", explode("companies"))


def _normalise_words(text: Column | str) -> Column:
    return array_join(
        regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0), " "
    )
