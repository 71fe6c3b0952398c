"""Every job runs on tables with no rows (except where an empty input is an error)."""

from __future__ import annotations

import inspect
import os

import pytest

from folioflow import schemas
from folioflow.plans import ingest, models, quality, refresh, reports
from folioflow.session import work_dir
from folioflow.streaming import prices as streaming

JOBS = [
    fn
    for module in (ingest, models, quality, refresh, reports, streaming)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = work_dir(spark, "empty-tables")
    for table in schemas.TABLE_COLUMNS:
        spark.createDataFrame([], schemas.schema(table)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, empty_dir, job):
    if job is ingest.conform_snapshot_job:
        with pytest.raises(ValueError):
            job(spark, empty_dir)
        return
    df = job(spark, empty_dir)
    assert df.count() >= 0
