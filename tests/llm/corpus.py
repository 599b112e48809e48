"""Synthetic documents and pure-Python reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from lorelake.sources.inline import inline_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key node draw size kept host signals spans secrets decoded score digest group _lane _key".split()


def create_df(spark, schema: str, records: Iterable) -> DataFrame:
    return inline_table(spark, records, StructType.fromDDL(schema))


def documents(spark, texts, ids=None, sources=None, langs=None) -> DataFrame:
    """Build a documents DataFrame; IDs default to a zero-based sequence."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
    )
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in zip(*columns)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, plus a non-comparable map column with a dotted name."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).withColumn("a.b", expr("map(1, 2)"))


def prose(
    seed, num_words: int, syllables="ka lo mi ren tu sha vo pel din gor bra the".split()
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, component ID and keep flag."""
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 7 * len(shingles[a] & shingles[b])
        >= 3 * (len(shingles[a]) + len(shingles[b]))
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )
