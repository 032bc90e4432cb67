"""Every job runs over empty source tables (made up for the test) and returns no error."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from rentwise import jobs
from rentwise.sources.tables import SCHEMAS


def _simple_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in params[:2]] == ["spark", "source_dir"] and len(required) == 2:
            names.append(name)
    return names


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", _simple_jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    result = getattr(jobs, job)(spark, empty_dir)
    assert result.count() >= 0
