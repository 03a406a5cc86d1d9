"""Physical plans of the batch jobs: no Python in the row path, no gathering of raw rows.

Python runs only in the two operators built for user-supplied Python functions. Every
single-partition exchange must sit over an aggregate (a global total or the small per-range
carry tables), never over raw rows.
"""

from __future__ import annotations

import re

import pytest

from test_queries_sql import CASES

PYTHON_NODES = re.compile(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)")
USER_PYTHON = {"keyed_user_reduce", "keyed_stateful_emit"}
BATCH = sorted(n for n in CASES if not n.endswith("_stream") and n not in (
    "word_running_count", "click_stream_ingest"))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, sf001, static_plans, name):
    job, _ = CASES[name]
    plan = physical_plan(job(spark, sf001))
    if name not in USER_PYTHON:
        assert not PYTHON_NODES.search(plan), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "Aggregate" in child, f"single-partition exchange over {child.strip()}"
