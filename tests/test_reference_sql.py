"""Every job with reference SQL returns the same rows and columns as that SQL.

By default the tables are the dirty copy (NULLs, repeated rows, repeated
keys); REFERENCE_TABLES names another table folder under TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from stellate.catalog import JOBS, REFERENCE_SQL

from .conftest import duck_views, first_difference, same_rows, tables_folder

FOLDER = os.environ.get("REFERENCE_TABLES", "odd")


@pytest.fixture(scope="module")
def duck():
    return duck_views(tables_folder(FOLDER))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    result = JOBS[name](spark, tables_folder(FOLDER))
    actual = [tuple(r) for r in result.collect()]
    cursor = duck.execute(REFERENCE_SQL[name])
    expected = cursor.fetchall()
    assert result.columns == [d[0] for d in cursor.description]
    assert same_rows(actual, expected), first_difference(actual, expected)
