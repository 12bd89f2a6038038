"""Check each built-in job against its reference SQL and verify that its physical plan scales."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.builders import SCHEMAS, make_arrow_table
from tests.compare import assert_matches_sql
from trendlens.plans.catalog import JOBS
from trendlens.streaming import console

WITH_SQL = [name for name, job in JOBS.items() if job.sql]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", autouse=True)
def silent_console():
    """Prevent background jobs from printing into other tests' output."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(console, "print", lambda *args, **kwargs: None, raising=False)
        yield


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan and not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ]


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark):
    """Check the physical plan of every DataFrame a job writes, including intermediate tables."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_with_plan_check(df):
        assert_scalable_plan(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(write_with_plan_check))
        yield


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' SQL comparisons concurrently, as a small job leaves most cores idle."""

    def run_and_compare(name):
        result_df = JOBS[name].run(spark, data_dir)
        assert_matches_sql(result_df, JOBS[name].sql, data_dir, least_rows=1)
        return result_df

    selected_jobs = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_and_compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql_with_scalable_plan(comparisons, name):
    assert_scalable_plan(comparisons[name].result())


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(table, []),
            tmp_path / f"{table}.parquet" / "part-0.parquet",
        )

    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda job: job.run(spark, str(tmp_path)).count(), JOBS.values()
        )
    nonempty_jobs = {name for name, count in zip(JOBS, counts) if count}

    # These two jobs emit rows per candidate delay and per micro-batch, not per input row.
    assert nonempty_jobs <= {"watermark_delay_tradeoff", "stream_age_changes_console"}
