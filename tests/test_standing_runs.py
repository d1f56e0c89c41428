"""Test each scheduled job against its reference SQL on realistic, edge-case and empty snapshots."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carrel.plans import site, get_scheduled_jobs, get_sql_statements
from carrel.sources.schemas import SchemaError
from tests.support import assert_matches_sql, get_physical_plan, write_snapshot

RUNS = get_scheduled_jobs()
STATEMENTS = get_sql_statements()
APPROXIMATE_JOBS = {"active_patrons", "price_quantiles"}
PREDICTION_JOBS = {
    "checkout_forecast",
    "material_type_suggestions",
    "unclaimed_hold_risk",
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder, tmp_path_factory):
    empty_folder = write_snapshot(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield a (result, plan) future per selected test case. Jobs run concurrently because small queries leave cores idle."""

    def run_job(name, snapshot):
        result_df = RUNS[name](spark, folders[snapshot])
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", RUNS)
def test_job_output_and_physical_plan(outcomes, folders, name, snapshot):
    result_table, plan = outcomes[name, snapshot].result()
    if name in STATEMENTS:
        assert_matches_sql(result_table, STATEMENTS[name], folders[snapshot])
    assert result_table.num_rows > 0 or snapshot == "empty"
    assert not [
        operator
        for operator in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


def test_job_fails_on_missing_column(spark, odd, tmp_path):
    odd["item_records"].write.parquet(f"{tmp_path}/item_records.parquet")
    assert site.load_snapshot(spark, str(tmp_path))["item_records"].columns
    odd["item_records"].drop("ill_flag").write.parquet(
        f"{tmp_path}/item_records.parquet", mode="overwrite"
    )
    with pytest.raises(SchemaError, match="ill_flag is missing"):
        RUNS["item_counts"](spark, str(tmp_path))
