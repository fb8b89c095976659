"""Every job with expected-result SQL returns exactly what the SQL states.

Run on the smallest scale and on the table copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from oracle import compare

from caseflow.plans import cases, cases_sql, collaboration, collaboration_sql, delivery, delivery_sql, journeys, journeys_sql, reports
from caseflow.streaming import idle_alerts

ORACLES = {**cases_sql.ORACLES, **collaboration_sql.ORACLES, **delivery_sql.ORACLES, **journeys_sql.ORACLES}
VERSION_ORDERS = {**cases_sql.VERSION_ORDER, **collaboration_sql.VERSION_ORDER}
MODULES = (cases, collaboration, delivery, idle_alerts, journeys, reports)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = job(name)(spark, path)
    ok, message = compare(df, path, ORACLES[name], version_orders=VERSION_ORDERS)
    assert ok, message
