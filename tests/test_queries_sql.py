"""Every named query equals its DuckDB statement over the same tables."""

import pytest

import compare
from loanrecon import queries

STATEMENTS = compare.statements()
NAMES = sorted(STATEMENTS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(tables_dir):
    return compare.duck(tables_dir)


def test_every_statement_names_a_query():
    missing = [n for n in NAMES if not hasattr(queries, n)]
    assert missing == []


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, tables_dir, con, name):
    df = getattr(queries, name)(spark, tables_dir)
    expected = con.sql(STATEMENTS[name])
    assert df.columns == expected.columns
    got = df.collect()
    want = expected.fetchall()
    assert compare.bag(got) == compare.bag(want), compare.diff(got, want)
