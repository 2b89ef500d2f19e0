"""Check that each job with a SQL definition matches DuckDB's result for that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from readtrail.catalog import jobs
from readtrail.definitions import has_definition
from tests.support.compare import assert_same_rows, run_sql_definition

DEFINED_JOBS = [name for name in jobs() if has_definition(name)]

ORDERED_JOBS = {
    "sessions_daily",
    "content_performance",
    "event_funnel",
    "traffic_source",
    "sessions_time_series",
    "content_table_pages",
    "engagement_by_category",
    "content_category_filter",
    "content_by_taxonomy",
    "funnel_steps",
    "funnel_detail",
    "channel_share",
    "traffic_table",
    "traffic_heat_table",
    "ordered_cme_funnel",
    "stream_sessions_daily",
}


@pytest.fixture(scope="module")
def data_dirs(sample_data, messy_site, empty_site) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.01"),
        "messy": messy_site,
        "empty": empty_site,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases in a thread pool, since small jobs mostly wait on Spark."""

    def run_job(job: str, tables: str) -> pa.Table:
        return jobs()[job](spark.newSession(), data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition(results, data_dirs, job, tables):
    actual = results[job, tables].result()
    expected = run_sql_definition(data_dirs[tables], job)

    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, expected, ordered=job in ORDERED_JOBS)
    assert tables == "empty" or expected.num_rows > 0
