"""Test resuming the pipeline from checkpoints and recovering from executor loss."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from carrel.llm.exact_dedup import mark_exact_copies
from carrel.llm.near_dedup import mark_near_copies
from carrel.llm.secret_scan import find_secrets
from carrel.llm.sharding import assign_shards
from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import (
    FORCE_SHUFFLE_CONFIG,
    collect_multiset,
    simulate_executor_loss,
    spark_settings,
    values,
)

STAGES_ENDING_IN_SHUFFLE = {
    "exact copies": mark_exact_copies,
    "near copies": mark_near_copies,
    "secrets": lambda docs: find_secrets(docs).selectExpr(
        "doc_id", "string(findings) AS findings"
    ),
    "shards": lambda docs: assign_shards(
        docs, size="length(text)", dimensions=["length(text)"], shards=2
    ),
}


@pytest.fixture
def corpus(spark, tmp_path):
    create_documents_df(spark, [(doc_id, "text") for doc_id in range(4)]).write.parquet(
        f"{tmp_path}/corpus/documents.parquet"
    )
    return f"{tmp_path}/corpus"


def patch_stages(monkeypatch, **conditions):
    stages = [
        (name, lambda spark, docs, folder, condition=condition: docs.where(condition))
        for name, condition in conditions.items()
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    failing_condition = "assert_true(doc_id < 3) IS NULL"
    output_dir = tmp_path / "stages"
    patch_stages(monkeypatch, first="doc_id > 0", second=failing_condition)
    with pytest.raises(PySparkException):
        corpus_pipeline.run_with_checkpoints(spark, corpus, str(output_dir))
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["1_first"]

    patch_stages(monkeypatch, first=failing_condition, second="doc_id != 2")
    corpus_pipeline.main(["--input", corpus, "--output", str(output_dir)])
    assert values(spark.read.parquet(f"{output_dir}/2_second"), "doc_id") == [1, 3]


def test_rejects_checkpoints_from_different_input(spark, corpus, tmp_path, monkeypatch):
    patch_stages(monkeypatch, nothing="FALSE", everything="TRUE")
    assert corpus_pipeline.run_with_checkpoints(
        spark, corpus, f"{tmp_path}/stages"
    ).isEmpty()
    create_documents_df(spark, [(9, "more")]).write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_with_checkpoints(spark, corpus, f"{tmp_path}/stages")


@pytest.mark.parametrize("name", STAGES_ENDING_IN_SHUFFLE)
def test_shuffle_recomputation_preserves_rows_and_partitioning(spark, name):
    # The password is synthetic test data.
    docs = create_documents_df(
        spark,
        [
            (i % 50, f"{generate_prose(i % 7)} password=madeup{i % 3}")
            for i in range(60)
        ],
    )
    with spark_settings(spark, FORCE_SHUFFLE_CONFIG):
        result_df = STAGES_ENDING_IN_SHUFFLE[name](docs).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        rows_before_loss = collect_multiset(result_df)
        simulate_executor_loss(spark)
        assert (
            collect_multiset(result_df) == rows_before_loss
            and len({row[-1] for row in rows_before_loss}) > 1
        )
