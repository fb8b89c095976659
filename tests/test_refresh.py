"""Figures refreshed load by load equal figures computed afresh."""

from __future__ import annotations

import os

from caseflow.operators import events as ev
from caseflow.operators.history import status_history
from caseflow.plans import refresh
from caseflow.plans.common import enriched_events, tables


def afresh(t, cutoff: str) -> dict[tuple, int]:
    status = ev.status_events(ev.fan_out_scopes(enriched_events(t, cutoff)))
    figures = refresh.case_figures(status_history(status, by=["scope"], hot_case_rows=None), ["scope"])
    return {tuple(r)[:3]: r.value for r in figures.collect()}


def stored(spark, out: str) -> dict[tuple, int]:
    return {tuple(r)[:3]: r.value for r in refresh.figures_of(spark, out, refresh.newest_version(spark, out)).collect()}


def test_each_load_gives_what_a_full_run_gives(spark, data_dir, tmp_path):
    t, out = tables(spark, os.path.join(data_dir, "odd")), str(tmp_path / "figures")
    loads = ["2024-06-01 00:00:00", "2026-03-20 00:00:00", "2026-04-01 00:00:00"]
    for load in loads:
        assert refresh.refresh_figures(t, load, out)
        assert stored(spark, out) == afresh(t, load)
        # a repeated or earlier load changes nothing
        assert not refresh.refresh_figures(t, load, out) and not refresh.refresh_figures(t, loads[0], out)
    # a load that stopped before it was complete is not read, and is run again
    half = refresh.load_name("2026-04-20 00:00:00")
    refresh.figures_of(spark, out, refresh.newest_version(spark, out)).write.parquet(os.path.join(out, "figures", f"version={half}-stopped", "section=x", "scope=ALL"))
    assert stored(spark, out) == afresh(t, loads[-1])
    assert refresh.refresh_figures(t, "2026-04-20 00:00:00", out)
    assert stored(spark, out) == afresh(t, "2026-04-20 00:00:00")
