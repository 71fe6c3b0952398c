"""Plan checks over every job: no Python UDFs but for solvers, and no window without a partition key."""

from __future__ import annotations

import inspect
import os

import pytest

from folioflow.plans import ingest, models, quality, refresh, reports
from folioflow.streaming import prices as streaming

JOBS = [
    fn
    for module in (ingest, models, quality, refresh, reports, streaming)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]

# Jobs that solve an equation per account, which no built-in function does.
SOLVERS = {"money_weighted_returns_job"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange (no partition key)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "Exchange" in below:
                if "SinglePartition" in below:
                    found.append(line.strip())
                break
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, job):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = job(spark, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert job.__name__ in SOLVERS or not any(node in plan for node in PYTHON_NODES), plan
    assert not unpartitioned_windows(plan), plan


def test_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(keyed._jdf.queryExecution().executedPlan().toString())
