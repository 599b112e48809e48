import hashlib
from collections import Counter

import corpus_pipeline
from tests.helpers import rows, values
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def run_pipeline(spark, docs, data_dir):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_output_reflects_every_stage(spark, tmp_path):
    # The password is a dummy test value.
    small_source = {
        100: prose(100, 60),
        101: f"{prose(101, 30)} password=not-a-real-one-42 end",
    }
    dropped = {
        102: apply_random_edits(small_source[100], 1, 1),
        103: small_source[100],
        104: "short",
        105: "again and " * 40,
        106: None,
    }
    texts = {n: prose(n, 50) for n in range(40)} | small_source | dropped
    docs = documents(
        spark,
        list(texts.values()),
        list(texts),
        ["big" if n < 100 else "small" for n in texts],
    )
    result_df = run_pipeline(spark, docs, tmp_path)

    repeats = Counter(values(result_df, "doc_id"))
    assert repeats[100] == repeats[101] == 3 and not repeats.keys() & dropped.keys()
    assert sum(repeats[n] for n in range(40)) == round((40 * 50 - 2 * 92) / 50)
    redacted_hash = hashlib.sha256(
        f"{prose(101, 30)} [SECRET] end".encode()
    ).hexdigest()
    assert (
        values(result_df.filter("doc_id = 101"), "decoded_sha256")
        == [redacted_hash] * 3
    )
    assert result_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_every_stage_handles_edge_case_rows_and_preserves_columns(spark):
    texts = [None, "", prose(1, 30), prose(1, 30), prose(2, 100_000), prose(3, 30)]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 3, 4, None], ["a", None] * 3, [None] * 6)
    )
    results = {name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES}
    assert [df.dtypes for df in results.values()][:-1] == [docs.dtypes] * 4
    assert {
        name: values(df, "doc_id")
        for name, df in results.items()
        if name != "source_mixing"
    } == {
        "quality_rules": [None, 3, 3, 4],
        "near_dedup": [None, 1, 2, 3, 4],
        "secret_scan": [None, 1, 2, 3, 3, 4],
        "bpe_encoding": [None, 1, 2, 3, 3, 4],
    }
    assert (
        values(results["source_mixing"].filter("source IS NULL"), "doc_id")
        == [None] * 3 + [2] * 3 + [3] * 3
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert rows(run_pipeline(spark, documents(spark, []), tmp_path)) == []
