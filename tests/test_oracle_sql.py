"""Every report with DuckDB SQL equals that SQL's result on the test tables,
including the odd tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from feedlens.plans.oracle_sql import oracle_sql
from oracle import compare
from registry import report

NAMES = sorted(oracle_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_oracle_sql(spark, name, folder, sf001):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    df = report(name)(spark, base)
    problems = compare(df, base, oracle_sql()[name])
    assert not problems, "\n".join(problems)
