"""Every job that has reference SQL returns exactly the rows DuckDB computes from it, on the
regular exports and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from boxoffice.operators.sql import available, reference_sql
from boxoffice.plans import jobs
from compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, folder, name):
    job = jobs.JOBS[name]
    assert_same(job(spark, folder), duck(folder), reference_sql(name))
