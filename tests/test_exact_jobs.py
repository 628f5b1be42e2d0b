"""Every exact job agrees with its DuckDB statement on the small and the odd tables."""

import pytest

from stopwise.plans.catalog import JOBS, STREAMING
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

BATCH = sorted(n for n, (_, sql) in JOBS.items() if sql is not None and n not in STREAMING)
STREAMS = sorted(n for n, (_, sql) in JOBS.items() if sql is not None and n in STREAMING)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, name, folder):
    tables = f"{data_root()}/{folder}"
    job, sql = JOBS[name]
    expected = duck(tables).execute(sql).fetchdf()
    assert_same_rows(job(spark, tables), expected)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_job_matches_sql(spark, name):
    tables = f"{data_root()}/odd"
    job, sql = JOBS[name]
    expected = duck(tables).execute(sql).fetchdf()
    assert_same_rows(job(spark, tables), expected)
