"""Helpers for building small test DataFrames and inspecting results."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from lorelake.schemas import INPUT_SCHEMAS
from lorelake.sources.inline import inline_table

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
DAY = date(2025, 3, 1)
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TABLE_HEADER = "| 대분류 | 직접 확인되는 기술 | 흐름 | 간접기술 |\n|---|---|---|---|\n"


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def hit(chunk_id, *technology_ids) -> dict:
    return {
        "chunk_id": chunk_id,
        "technology_ids": list(technology_ids),
        "source_id": "S1",
        "evidence_type": "DIRECT",
    }


def vector(*leading_values: float) -> list[float]:
    return [*map(float, leading_values), *[0.0] * (32 - len(leading_values))]


def fill_defaults(name: str, records) -> list[dict]:
    """Return records for an input table with omitted columns set to valid defaults."""

    def get_defaults(n: int) -> dict:
        return {
            **dict.fromkeys(
                (
                    "file_id",
                    "sheet_row",
                    "technology_key",
                    "relation_key",
                    "question_id",
                ),
                n,
            ),
            **dict.fromkeys(
                ("modified_at", "loaded_at", "requested_at", "logged_at", "created_at"),
                START,
            ),
            "source_id": f"S{n}" if name == "workspace_files" else "S1",
            "extract_record_id": f"X{n}",
            "technology_id": f"T{n}",
            "technology_name": f"Tech {n}",
            "chunk_id": f"C{n}",
            "request_id": f"r{n}",
            "feedback_id": f"f{n}",
            "session_id": "s1",
            "ingest_date": DAY,
            "relation_type": "flows_to",
            "evidence_type": "DIRECT",
            "question": "What is it?",
            "status": "success",
        }

    columns = INPUT_SCHEMAS[name].names
    assert all(record.keys() <= set(columns) for record in records)
    return [
        {c: (get_defaults(n) | record).get(c) for c in columns}
        for n, record in enumerate(records, start=1)
    ]


def table(spark, name: str, *records: dict) -> DataFrame:
    return inline_table(
        spark,
        [record.values() for record in fill_defaults(name, records)],
        INPUT_SCHEMAS[name],
    )


def table_from_columns(spark, name: str, **columns: list) -> DataFrame:
    return table(
        spark,
        name,
        *(dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)),
    )


def files(spark, path: str, *contents) -> DataFrame:
    """Build a ``workspace_files`` DataFrame with one workspace (S1, S2, ...) per item in ``contents``."""
    return table(
        spark,
        "workspace_files",
        *({"file_path": path, "content": content} for content in contents),
    )


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    collected = list(
        zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column) -> list:
    return [value for (value,) in rows(df, column)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plan of every DataFrame written in this context, including materialized intermediates."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
