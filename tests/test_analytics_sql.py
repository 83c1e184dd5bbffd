"""Every analytics job agrees with its SQL statement, on regular and on dirty tables."""

import pytest

from paddock import jobs
from paddock.plans import sql
from tests.support import diff_rows, duckdb_over, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, name)
    df = job(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_over(root), sql.statement(name), df.columns)
    assert not diff_rows(got, want), diff_rows(got, want)
