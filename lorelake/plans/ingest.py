"""Ingest landing CSV deliveries into date-partitioned Bronze folders, preserving raw values."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from lorelake.errors import require
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.schemas import ENTITY_SCHEMAS, schema
from lorelake.session import run_concurrently
from lorelake.sources.bronze import (
    BRONZE_FORMAT,
    list_current_deliveries,
    date_partition_path,
    read_deliveries,
)
from lorelake.storage.files import FileSystem, TemporaryFolder
from lorelake.storage.formats import FORMATS
from lorelake.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from lorelake.storage.store import TableStore

_FOLDER_DATE_PATTERN = r"(\d{4}-\d\d-\d\d)/[^/]+$"


def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    run_date: date,
    entities: Iterable[str] = ENTITY_SCHEMAS,
) -> DataFrame:
    """Ingest one delivery, replacing only the ``run_date`` partition, and return a receipt listing the source files.

    The landing folder must be extraction output or contain ``<entity>.csv`` or ``<entity>/*.csv``.
    No data is published if Bronze already has identical rows for that date.
    """
    landing = TableStore(spark, landing_dir)

    def build_glob_patterns(entity: str) -> list[str]:
        folders = landing.paths(entity) or [f"{landing_dir}/{entity}"]
        return [
            f"{landing_dir}/{entity}.csv",
            *(f"{folder}/*.csv" for folder in folders),
        ]

    return _ingest(
        spark,
        {entity: build_glob_patterns(entity) for entity in entities},
        bronze_dir,
        run_date,
    )


def backfill(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    entities: Iterable[str] = ENTITY_SCHEMAS,
) -> DataFrame:
    """Backfill all dates from ``<entity>/<...yyyy-MM-dd>/*.csv`` in one pass per entity."""
    patterns = {
        entity: [f"{landing_dir}/{entity}/*????-??-??/*.csv"] for entity in entities
    }
    return _ingest(spark, patterns, bronze_dir, run_date=None)


def _ingest(
    spark: SparkSession,
    patterns: dict[str, list[str]],
    bronze_dir: str,
    run_date: date | None,
) -> DataFrame:
    matched_patterns = {
        entity: [p for p in candidates if FileSystem(spark, p).has_match(p)]
        for entity, candidates in patterns.items()
    }
    missing_entities = [
        entity for entity, paths in matched_patterns.items() if not paths
    ]
    require(
        not missing_entities, f"the landing folder has no files for {missing_entities}"
    )
    tasks = (
        partial(_ingest_entity, spark, entity, paths, bronze_dir, run_date)
        for entity, paths in matched_patterns.items()
    )
    receipt = union_all(run_concurrently(spark, *tasks))
    TableStore(spark, f"{bronze_dir}/_runs").commit(append={"receipts": receipt})
    return receipt


def _ingest_entity(
    spark: SparkSession,
    entity: str,
    paths: list[str],
    bronze_dir: str,
    run_date: date | None,
) -> DataFrame:
    """Stage all date partitions, publish those that are new or changed, and return the receipt."""
    ingest_date = (
        lit(run_date)
        if run_date
        else regexp_extract("_metadata.file_path", _FOLDER_DATE_PATTERN, 1).cast("date")
    )
    file_metadata = spark.read.load(paths, "binaryFile").select(
        lit(entity), ingest_date, "path", "length", "modificationTime"
    )
    receipt, metrics = materialize_with_metrics(
        file_metadata.toDF(
            "entity", "ingest_date", "path", "size_bytes", "modified_at"
        ),
        days=expr("collect_set(string(ingest_date))"),
    )
    days = {run_date} if run_date else set(map(date.fromisoformat, metrics["days"]))
    incoming_df = _read_landing(spark, entity, paths, ingest_date)

    fs = FileSystem(spark, bronze_dir)
    deliveries = list_current_deliveries(spark, bronze_dir, entity)
    if overlapping_days := days & deliveries.keys():
        existing_df = read_deliveries(
            spark,
            entity,
            [
                path
                for existing_day in overlapping_days
                for path in deliveries[existing_day][1]
            ],
        )
        days -= overlapping_days - _find_changed_days(incoming_df, existing_df)
    if days:
        with TemporaryFolder(spark, f"{bronze_dir}/_staging") as staging:
            BRONZE_FORMAT.writer(incoming_df).partitionBy("ingest_date").save(
                f"{staging.path}/days"
            )
            for day in sorted(days):
                staged_path, version = f"{staging.path}/days/ingest_date={day}", (
                    deliveries[day][0] + 1 if day in deliveries else 1
                )
                if not fs.exists(staged_path):
                    # An empty delivery must still supersede the previous one, and streaming readers only detect files.
                    fs.create_text(
                        f"{staged_path}/empty.csv",
                        ",".join(ENTITY_SCHEMAS[entity].names) + "\n",
                    )
                fs.publish(
                    staged_path,
                    f"{date_partition_path(bronze_dir, entity, day)}/{version:04d}",
                )
    return receipt


def _find_changed_days(incoming_df: DataFrame, existing_df: DataFrame) -> set[date]:
    """Return the dates whose checksum (sum of row hashes) differs between the incoming and existing data."""
    row_hash = xxhash64(to_json(struct(*incoming_df.columns))).cast("decimal(20,0)")
    signed_hashes = incoming_df.select("ingest_date", row_hash.alias("hash")).union(
        existing_df.select("ingest_date", -row_hash)
    )
    return {
        day
        for day, checksum_diff in signed_hashes.groupBy("ingest_date")
        .agg(F.sum("hash"))
        .collect()
        if checksum_diff
    }


def _read_landing(
    spark: SparkSession, entity: str, paths: list[str], ingest_date: Column
) -> DataFrame:
    """Read CSV files with mixed LF and CRLF line endings, preserving line breaks inside quoted values.

    Line-ending auto-detection rewrites quoted line breaks, so the separator is set to LF, which leaves any
    preceding CR on the last field. A first pass validates the headers and trims unquoted values, so a value
    that still ends in CR was quoted and must keep it. If any such record exists, the two passes are joined on
    file path and record number, which don't depend on how files are packed into tasks.
    """
    columns = ENTITY_SCHEMAS[entity].names
    last_column = col(columns[-1])
    is_corrupt = col("_torn").isNotNull()

    def read_csv(**options) -> DataFrame:
        reader = FORMATS["csv"].reader(spark, schema(*columns, "_torn"))
        df = reader.load(
            paths, lineSep="\n", columnNameOfCorruptRecord="_torn", **options
        )
        return df.withColumns(
            {"ingest_date": ingest_date, "_file": col("_metadata.file_path")}
        )

    def with_row_number(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_row"))
        return df.withColumn("_row", monotonically_increasing_id()).withColumn(
            "_row", row_number
        )

    trimmed_df = read_csv(ignoreTrailingWhiteSpace=True)
    raw_df = read_csv(enforceSchema=True)
    _, quoted_cr_count = materialize_counted(
        trimmed_df.filter(last_column.endswith("\r"))
    )
    if quoted_cr_count:
        quoted_cr_df = (
            with_row_number(trimmed_df)
            .filter(last_column.endswith("\r"))
            .selectExpr("_file", "_row", "true AS _quoted")
        )
        raw_df = lookup_join(
            with_row_number(raw_df), materialize(quoted_cr_df), ["_file", "_row"]
        )
    else:
        raw_df = raw_df.withColumn("_quoted", lit(False))
    is_blank_line = is_corrupt & (concat_ws(",", *columns) == "\r")
    field_count_error = raise_error(
        concat(lit(f"a record of {entity} has too few or too many fields: "), "_torn")
    )
    unquoted_value = nullif(regexp_replace(last_column, r"\r\z", ""), lit(""))
    last_value = (
        when(is_corrupt, field_count_error)
        .when(col("_quoted"), last_column)
        .otherwise(unquoted_value)
    )
    return raw_df.filter(~is_blank_line).select(
        *columns[:-1], last_value.alias(columns[-1]), "ingest_date"
    )
