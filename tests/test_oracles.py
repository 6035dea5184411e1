"""Every query with reference SQL matches it on the sample tables, the odd ones included."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from crease import jobs
from crease.oracles import ORACLE_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, folder, con, name):
    assert_same(getattr(jobs, name)(spark, folder), con, ORACLE_SQL[name], name)
