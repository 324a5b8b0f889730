"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from echolens.operators.reference_sql import available, reference_sql
from echolens.plans import jobs

from compare import assert_same
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, name)
    assert_same(job(spark, root), root, reference_sql(name))
