"""Every batch job with reference SQL returns exactly the reference result on the small tables."""

from __future__ import annotations

import pytest

from ticketyard.plans import jobs
from ticketyard.plans.reference_sql import REFERENCE_SQL

from .oracle import assert_same, duck

BATCH_JOBS = sorted(name for name in REFERENCE_SQL if not name.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, small_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, small_dir), duck(small_dir), REFERENCE_SQL[name])
