"""Every job with a reference statement returns the statement's rows on real and odd data.

The statements are written against the raw tables the simple way (joins of raw rows,
DuckDB's own grouping), so they check the jobs' pre-aggregated Spark plans independently.
"""

from __future__ import annotations

import pytest

from marketlens.plans import reports, runs, streams
from marketlens.reference import library_statements
from tests.conftest import data_dir, duck_views
from tests.helpers import as_bag, bag_diff

STATEMENTS = library_statements()
JOB_MODULES = (reports, streams, runs)


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck_views(folder)


def test_every_statement_has_a_job():
    assert [n for n in STATEMENTS if job(n) is None] == []


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, dataset, name):
    folder, con = dataset
    got = job(name)(spark, folder)
    cursor = con.execute(STATEMENTS[name])
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert got.columns == expected_columns
    rows = got.collect()
    assert as_bag(rows) == as_bag(expected), bag_diff(rows, expected)
