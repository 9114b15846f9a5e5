"""Every packaged job equals its reference SQL, on the small store and on the odd one."""

from __future__ import annotations

import pytest

from runshift.plans import jobs
from runshift.plans.jobs_sql import JOBS_SQL
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

#: Job function of each query name (the name of the function, unless listed here).
RENAMED = {"read_store": "read_store_counts"}


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS_SQL))
def test_job_matches_sql(spark, store, name):
    store_dir = data_dir(store)
    fn = getattr(jobs, RENAMED.get(name, name))
    assert_same(fn(spark, store_dir), duck(store_dir), JOBS_SQL[name])
