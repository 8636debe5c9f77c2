"""Every query with reference SQL returns the same rows as that SQL (sf0.001)."""

from __future__ import annotations

import pytest

from compare import compare, duck_connection
from ebanista.jobs import analytics, credit, loads, operations, reports, stock, streams, warehouse
from ebanista.plans.sql import available, reference_sql

JOB_MODULES = (analytics, credit, operations, warehouse, loads, reports, stock, streams)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, small, name):
    df = job(name)(spark, small)
    con = duck_connection(small)
    ref = con.execute(reference_sql(name)).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    problems = compare(df.collect(), ref, columns, ordered=(name == "kardex"))
    assert not problems, "\n".join(problems)
