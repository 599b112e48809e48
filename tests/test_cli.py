import json

import pytest

from lorelake.cli import JOBS, main
from lorelake.plans.audits import AUDITS
from lorelake.plans.build import publish_chunks
from lorelake.storage.store import TableStore
from tests.helpers import table_from_columns, files, table


def run(command: str, *extra_args: str) -> int:
    return main([*command.split(), *extra_args])


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and f"lorelake {job}" in capsys.readouterr().out


def test_query_saves_results(spark, tiny, tmp_path):
    assert (
        run(
            f"query --name lake_relation_counts --data {tiny.data_dir} --save {tmp_path}/out --format jsonl"
        )
        == 0
    )
    assert (
        sum(row.relation_count for row in spark.read.json(f"{tmp_path}/out").collect())
        == tiny.mart_relation.count()
    )


def test_sequential_jobs_share_one_mart(spark, tiny, tmp_path, capsys):
    for job in ("adopt-mart", "record-requests"):
        assert run(f"{job} --data {tiny.data_dir} --mart {tmp_path}") == 0
    assert (
        run(
            f"sql --mart {tmp_path} --text",
            "SELECT sum(request_count) FROM vw_daily_request_summary",
        )
        == 0
    )
    assert (
        f"{TableStore(spark, str(tmp_path)).rows('fact_ai_request')}|"
        in capsys.readouterr().out
    )


def test_ask_requests_appear_in_published_views_and_snapshot(spark, tiny, tmp_path):
    mart_path = f"{tmp_path}/mart"
    assert run(f"adopt-mart --data {tiny.data_dir} --mart {mart_path} --complete") == 0
    assert run(f"publish --mart {mart_path} --schema asked") == 0
    assert run(f"ask --data {tiny.data_dir} --mart {mart_path} --batch first") == 0
    assert run(f"compact --store {mart_path} --tables fact_ai_request") == 0
    assert (
        run(
            f"export-snapshot --data {tiny.data_dir} --mart {mart_path} --out {tmp_path}/report"
        )
        == 0
    )
    detail = json.loads((tmp_path / "report/manifest.json").read_text())["outputs"][
        "AIRequestDetail.csv"
    ]
    assert (
        detail["records"]
        == spark.newSession().table("asked.vw_request_detail").count()
        > 0
    )


def test_index_syncs_published_chunks_and_reports_deletes_in_change_feed(
    spark, tmp_path
):
    technologies_df = table_from_columns(
        spark, "mart_technology", technology_name=["Tessark", "Qel"]
    )
    index_path = tmp_path / "index"
    publish_chunks(technologies_df, table(spark, "layer_rules"), f"{tmp_path}/rag")
    assert (
        run(f"follow-chunks --chunks {tmp_path}/rag --index {index_path} --embed") == 0
    )
    assert run(f"withdraw-chunks --index {index_path} --ids CH0002") == 0
    assert (
        run(
            f"changes --store {index_path} --table documents --since 1 --save {tmp_path}/out --format jsonl"
        )
        == 0
    )
    assert spark.read.json(f"{tmp_path}/out").select("chunk_id", "sign").collect() == [
        ("CH0002", -1)
    ]


def test_all_audit_reports_are_written_despite_failures(spark, tiny, tmp_path, capsys):
    assert run(f"audit --data {tiny.data_dir} --reports {tmp_path}") == 1
    failures = capsys.readouterr().err
    assert all(
        report in failures
        for report in ("mart_checks", "relation_violations", "registry_violations")
    )
    assert "chunk_evidence" not in failures and len(
        TableStore(spark, str(tmp_path)).tables
    ) == len(AUDITS)


def test_secret_scan_fails_without_printing_the_secret(spark, tmp_path, capsys):
    # Dummy password used only in this test.
    for name, content, exit_code in (
        ("clean", "password=''", 0),
        ("leaky", "password='made-up-value'", 1),
    ):
        files(spark, "app.env", content).write.parquet(
            f"{tmp_path}/{name}/workspace_files.parquet"
        )
        assert (
            run(
                f"audit --checks secrets --data {tmp_path}/{name} --reports {tmp_path}/reports"
            )
            == exit_code
        )
    assert "made-up-value" not in "".join(capsys.readouterr())


@pytest.mark.parametrize(
    "columns, status", [("*, 1 AS extra", 0), ("* EXCEPT (layer_name)", 1)]
)
def test_schema_drift_fails_only_on_missing_columns(
    spark, tiny, tmp_path, columns, status
):
    spark.sql(f"SELECT {columns} FROM {{rules}}", rules=tiny.layer_rules).write.parquet(
        f"{tmp_path}/layer_rules.parquet"
    )
    assert run(f"check-schemas --data {tmp_path} --tables layer_rules") == status
