"""Each ready-made job against its reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import queries as q
from creditlens.plans.oracle import library_sql
from tests.conftest import data_root
from tests.oracle import assert_same

SQL = library_sql()


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(f"{data_root()}/../odd") or os.path.isdir(f"{data_root()}/odd"):
        out.append("odd")
    return out


def _folder(name: str) -> str:
    root = data_root()
    if name == "odd" and not os.path.isdir(f"{root}/odd"):
        return f"{root}/../odd"
    return f"{root}/{name}"


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    base = _folder(folder)
    result = getattr(q, f"{name}_query")(spark, base)
    assert_same(result, SQL[name], base)
