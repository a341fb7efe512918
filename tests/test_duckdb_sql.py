"""Every report that has DuckDB SQL beside its code returns the same rows as DuckDB does on
the same tables, at a mid scale and on the table copy with nulls and repeats."""

import pytest

from stockflow.oracle import ORACLE_SQL
from stockflow.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import scale_dir

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, name, scale):
    base = scale_dir(scale)
    df = getattr(jobs, name)(spark, base)
    got = df.collect()
    con = duck(base)
    rel = con.sql(ORACLE_SQL[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    assert_same(got, want, df.columns, f"{name}@{scale}")
