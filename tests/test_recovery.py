"""Tests that recomputation after executor loss is deterministic."""

import pytest

from carrel.plans import get_scheduled_jobs
from tests.support import (
    FORCE_SHUFFLE_CONFIG,
    collect_multiset,
    simulate_executor_loss,
    spark_settings,
)


def count_executed_stages(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return sum(
        tracker.getStageInfo(stage_id).numCompletedTasks > 0 for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "checkout_facts",
        "queued_notices",
        "loans_due",
        "staff_sessions",
        "duplicate_bib_clusters",
    ],
)
def test_partitioning_is_deterministic_after_executor_loss(spark, data_dir, name):
    """Spark reruns only some tasks after executor loss, so a row that changed partition would be dropped or duplicated."""
    with spark_settings(spark, FORCE_SHUFFLE_CONFIG):
        df = get_scheduled_jobs()[name](spark, str(data_dir / "sf0.01")).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        before = collect_multiset(df)
        simulate_executor_loss(spark)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
        after = collect_multiset(df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len({row[-1] for row in before}) > 1 and count_executed_stages(spark, name) > 1
    )
    assert after == before
