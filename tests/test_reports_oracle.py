"""Every report with reference SQL equals DuckDB's answer on the shared tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from gridlens import oracle
from gridlens.plans import jobs

NAMES = sorted(oracle.all_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    problem = diff(df, folder, oracle.all_sql()[name])
    assert problem is None, problem
