"""Tests that a large load into a keyed table shuffles only the changed rows."""

import pytest

from lorelake.operators import sizing
from lorelake.operators.increments import KeyedTable
from lorelake.operators.joins import split_by_bloom_filter
from lorelake.storage import upkeep
from tests.helpers import recorded_plans, rows, values

COUNTS_TABLE = KeyedTable("counts", ["key"])


@pytest.fixture(autouse=True)
def no_file_is_small(monkeypatch):
    monkeypatch.setattr(sizing, "_SMALL_FILE_BYTES", 0)


def counts(spark, start: int, stop: int, amount_expr: str = "1"):
    """Build a DataFrame of counts for a range of keys. Key 0 maps to null."""
    return spark.range(start, stop).selectExpr(
        "nullif(id, 0) AS key", f"bigint({amount_expr}) AS n"
    )


def get_write_shuffle_flags(plans: list[str]) -> list[bool]:
    return sorted(
        "hashpartitioning" in plan for plan in plans if " AS partition#" in plan
    )


@pytest.mark.parametrize("word_bits", [21, 1])
def test_unchanged_rows_are_not_shuffled_regardless_of_bloom_filter_size(
    spark, store, as_if_large, monkeypatch, word_bits
):
    monkeypatch.setattr("lorelake.operators.joins._FILTER_WORD_BITS", word_bits)
    store.commit(
        append={
            COUNTS_TABLE.name: COUNTS_TABLE.add_up(store, counts(spark, 0, 200)).writes
        }
    )
    upsert_result = COUNTS_TABLE.add_up(
        store, counts(spark, -30, 30, "pmod(id + 2, 3) - 1")
    )
    with recorded_plans() as plans:
        store.commit(append={COUNTS_TABLE.name: upsert_result.writes})
    assert get_write_shuffle_flags(plans) == [False, True]

    sums = {
        key: (key >= 0) + ((key + 2) % 3 - 1 if key < 30 else 0)
        for key in range(-30, 200)
    }
    expected = [(None, 2), *((key, n) for key, n in sums.items() if key and n)]
    assert rows(store.read(COUNTS_TABLE.name)) == expected and store.rows(
        COUNTS_TABLE.name
    ) == len(expected)
    assert rows(upsert_result.after) == [
        (key, n) for key, n in expected if (key or 0) < 30
    ]
    assert (
        upsert_result.replaced,
        upsert_result.removed,
        upsert_result.arriving.count(),
    ) == (10, 10, 30)


def test_initial_load_sets_bucket_count_and_buckets_split_without_shuffle(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "ROWS_PER_BUCKET", 100)
    store.commit(
        append={
            COUNTS_TABLE.name: COUNTS_TABLE.add_up(
                store, counts(spark, 1, 1_001)
            ).writes
        }
    )
    assert len(store.folders(COUNTS_TABLE.name)) == 16
    store.commit(
        append={
            COUNTS_TABLE.name: COUNTS_TABLE.add_up(
                store, counts(spark, 1_001, 2_001)
            ).writes
        }
    )
    with recorded_plans() as plans:
        upkeep.optimize_tables(store)
    assert (
        get_write_shuffle_flags(plans) == [False]
        and len(store.folders(COUNTS_TABLE.name)) == 32
    )
    assert rows(COUNTS_TABLE.fetch(store, counts(spark, 999, 1_003))) == [
        (key, 1) for key in range(999, 1_003)
    ]


def test_bloom_filter_split_assigns_each_row_to_exactly_one_side(spark):
    candidate_keys, unmatched_keys = (
        values(df, "key")
        for df in split_by_bloom_filter(
            counts(spark, 0, 500), ["key"], counts(spark, 0, 5)
        )
    )
    assert {None, 1, 2, 3, 4} <= set(candidate_keys) and len(candidate_keys) < 10
    assert sorted(key or 0 for key in candidate_keys + unmatched_keys) == [*range(500)]
