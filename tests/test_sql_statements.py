"""Every job with a SQL statement of its result returns exactly that result (DuckDB)."""

from __future__ import annotations

import importlib
import os

import pytest

from eddy.plans.sql import statements
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

MODULES = ["titles", "visits", "edits", "members", "purchases", "text", "metrics", "keyed", "books"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"eddy.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    df = job(name)(spark, data_dir)
    names, want = duck_rows(duck(data_dir), statements()[name])
    assert df.columns == names
    assert_same_rows(spark_rows(df), want)
