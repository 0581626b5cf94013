"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from ridelake import jobs
from ridelake.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir

REFERENCES = reference_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck_connection(folder).execute(REFERENCES[name]).df()
    assert_same_rows(actual, expected)
