"""Length and NOT NULL constraints for the mart's tables in a SQL warehouse."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    struct,
    when,
)

from lorelake.operators.frames import union_all
from lorelake.operators.rules import require_no_violations


class ColumnLimits(NamedTuple):
    """A table's key columns and the maximum length, in UTF-16 code units, of each required and optional column."""

    row_id: tuple[str, ...]
    required: Mapping[str, int]
    optional: Mapping[str, int]


LIMITS = {
    "technology": ColumnLimits(
        ("technology_id",),
        {"technology_id": 16, "technology_name": 256, "source_id": 16},
        {"category_raw": 256},
    ),
    "category": ColumnLimits(
        ("category_id",), {"category_id": 16, "category_name": 256, "source_id": 16}, {}
    ),
    "relation": ColumnLimits(
        ("relation_key",),
        {
            "source_technology_id": 16,
            "target_technology_id": 16,
            "relation_type": 128,
            "evidence_type": 32,
            "source_id": 16,
        },
        {},
    ),
    "use_case": ColumnLimits(
        ("source_id", "record_number"),
        {"company_name": 256, "technology_id": 16},
        {
            "industry": 256,
            "use_case": 1000,
            "business_effect": 1000,
            "evidence_type": 32,
            "source_id": 16,
        },
    ),
    "request": ColumnLimits(
        ("request_id",), {"status": 32}, {"error_type": 128, "model_name": 128}
    ),
}


def find_limit_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``missing`` and ``too_long`` violations per table, row id and column, with the maximum value length."""
    violations = union_all(
        _find_table_violations(table_name, df) for table_name, df in tables.items()
    )
    return violations.groupBy(*violations.columns[:-1]).agg(
        F.max("value_length").alias("value_length")
    )


def require_within_limits(tables: Mapping[str, DataFrame]) -> None:
    """Raise a :class:`GateError` if the warehouse would reject a value. Values are never truncated."""
    require_no_violations(
        find_limit_violations(tables), "the mart's limits refuse a value"
    )


def _find_table_violations(table_name: str, df: DataFrame) -> DataFrame:
    key_cols, required, optional = LIMITS[table_name]

    def check_column(column: str, limit: int) -> Column:
        utf16_length = length(column) + regexp_count(
            column, lit(r"[\x{10000}-\x{10FFFF}]")
        )
        rule = when(utf16_length > limit, "too_long").when(
            isnull(column) & (column in required), "missing"
        )
        return struct(
            lit(column).alias("column_name"),
            rule.alias("rule_name"),
            utf16_length.alias("value_length"),
        )

    checks = inline(
        array(
            *(
                check_column(column, limit)
                for column, limit in {**required, **optional}.items()
            )
        )
    )
    results = df.select(
        lit(table_name).alias("table_name"),
        concat_ws(":", *key_cols).alias("row_id"),
        checks,
    )
    return results.dropna(subset="rule_name")
