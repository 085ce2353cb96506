"""Compare every job that has an exact result with its DuckDB reference query on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.support import assert_matches_sql
from wickwork import plans

JOBS_WITH_SQL = {
    name: job for name, job in plans.get_jobs().items() if plans.get_reference_sql(job)
}
JSON_COLUMNS = {
    "feed_rejects": ["raw"],
    "reject_bad_input": ["raw"],
    "topic_consume_resume": ["line"],
    "topic_relay_stream": ["currency", "ts"],
    "decode_trade_strings": ["price", "currency", "ts", "volume"],
    "decode_json_schemaless": ["json"],
    "encode_trade_json": ["message"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since small jobs mostly wait and leave cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(
            job(spark, data_dir),
            data_dir,
            plans.get_reference_sql(job),
            JSON_COLUMNS.get(job.__name__, ()),
        )

    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare,
                JOBS_WITH_SQL[case["name"]],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
