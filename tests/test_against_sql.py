"""Every job that has a cross-check statement returns exactly its rows (as a multiset)."""

import os

import pytest

from tests.compare import diff, duck, rows_of, sql_rows
from tradetally import jobs, sqlspec

NAMES = sorted(n[:-4].lower() for n in dir(sqlspec) if n.endswith("_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    got = rows_of(getattr(jobs, name)(spark, root))
    want = sql_rows(duck(root), getattr(sqlspec, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
