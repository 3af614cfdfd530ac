"""Each job with a reference statement agrees with it on the shared and the odd tables."""

import os

import pytest

from oracle_compare import compare, duckdb_connection
from shoplens import jobs
from shoplens.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, scale, name):
    path, con = scale
    df = getattr(jobs, name)(spark, path)
    problems = compare(df.collect(), df.columns, con, STATEMENTS[name])
    assert not problems, problems
