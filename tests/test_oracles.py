"""Every job that has oracle SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from loadcurve.plans import bookings, exports, flights, flown, market, panel, reports, schedule
from oracle import assert_same, duck

MODULES = (bookings, schedule, flown, market, flights, panel, exports, reports)
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and callable(getattr(m, name[: -len("_SQL")].lower(), None))
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_matches_oracle(spark, sf001, con, module, name):
    df = getattr(module, name)(spark, sf001)
    n = assert_same(df, con, getattr(module, name.upper() + "_SQL"))
    assert n > 0
