"""Library jobs against the DuckDB statements of their exact results, on the shipped
tables and on the small table copy with nulls, repeats and repeated keys."""

import pytest

from reviewrec.plans import jobs
from reviewrec.plans.result_sql import result_sql, result_sql_names
from reviewrec.streaming import jobs as stream_jobs
from tests.compare import compare, duck
STREAM = [n for n in result_sql_names() if hasattr(stream_jobs, n)]


@pytest.mark.parametrize("name", STREAM)
def test_stream_job_matches_statement(spark, odd, name):
    assert compare(getattr(stream_jobs, name)(spark, odd), duck(odd), result_sql(name)) is None
