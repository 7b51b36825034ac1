"""Every job with a DuckDB statement of its result must agree with it."""

import pytest

from certloom import catalog
from tests.helpers import assert_same, duck_connection


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", catalog.oracle_names())
def test_job_matches_sql(spark, data_dir, extract, name):
    root = f"{data_dir}/{extract}"
    con = duck_connection(root)
    assert_same(catalog.job(name)(spark, root), con, catalog.oracle_sql(name))
