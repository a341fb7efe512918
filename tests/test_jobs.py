"""Every job runs on the smallest tables and returns uniquely named columns."""

import pytest

from stockflow.__main__ import job_names
from stockflow.plans import jobs
from tests.conftest import scale_dir


@pytest.mark.parametrize("name", job_names())
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, scale_dir("sf0.001"))
    df.collect()
    assert len(set(df.columns)) == len(df.columns)
