"""On the odd tables (NULLs, repeated rows, repeated keys) every job with SQL still returns exactly its result."""

from __future__ import annotations

import os

import pytest

from ticketyard.plans import jobs
from ticketyard.plans.reference_sql import REFERENCE_SQL
from ticketyard.streaming import jobs as streaming

from .conftest import data_root
from .oracle import assert_same, duck


@pytest.fixture(scope="module")
def odd_dir():
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    job = getattr(streaming if name.startswith("stream_") else jobs, name)
    assert_same(job(spark, odd_dir), duck(odd_dir), REFERENCE_SQL[name])
