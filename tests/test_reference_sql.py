"""Every job that has reference SQL must return exactly what the SQL returns,
on the regular tables and on the small copy with nulls and repeated keys."""

import os

import pytest

from cargoscope import plans
from cargoscope.plans import catalog
from tests.oracle import assert_same

NAMES = plans.reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, sf):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    job = catalog.JOBS[name]
    n = assert_same(job(spark, tables_dir), tables_dir, plans.reference_sql(name))
    if sf == "sf0.01":
        assert n >= 0
