"""Every report and job equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_for
from builders import data_dir

from clickpath.plans import jobs, jobs_sql, reports, reports_sql

REPORTS = [
    name
    for name in dir(reports_sql)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(reports, name[:-4].lower())
]
JOBS = [name for name in dir(jobs_sql) if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower())]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("const", REPORTS)
def test_report(spark, folder, const):
    path, con = folder
    fn = getattr(reports, const[:-4].lower())
    assert_same_rows(fn(spark, path), con, getattr(reports_sql, const))


@pytest.mark.parametrize("const", JOBS)
def test_job(spark, folder, const):
    path, con = folder
    fn = getattr(jobs, const[:-4].lower())
    assert_same_rows(fn(spark, path), con, getattr(jobs_sql, const))


def test_every_report_has_sql():
    assert len(REPORTS) >= 40 and len(JOBS) >= 12
