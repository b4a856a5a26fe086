"""Every job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from cashcycle.plans import jobs
from cashcycle.plans.reference_sql import reference_sql
from tests.compare import compare, duck_with_tables
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, f"{name}_job")
    ok, msg = compare(job(spark, root), duck_with_tables(root), SQL[name])
    assert ok, f"{name}: {msg}"
