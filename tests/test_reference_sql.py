"""Every query that SQL can state exactly equals its reference SQL run by DuckDB."""

import os

import pytest

import frames
from crawlspan import jobs
from crawlspan.sql import reference_sql

ORDERED = {"archive_sorted"}
SQL = reference_sql()


def _folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_reference_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        cols, expected = frames.duck_rows(frames.duck(folder), SQL[name])
        assert df.columns == cols
        missing, extra = frames.diff(expected, frames.spark_rows(df), ordered=name in ORDERED)
        assert not missing and not extra, (folder, missing[:3], extra[:3])
