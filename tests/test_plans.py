"""Plan shape: native expressions only, no fact rows gathered into one
partition, and the ingest cutoff reaches the scan."""

from __future__ import annotations

import inspect
import os

import pytest

from caseflow.plans import cases, collaboration, delivery

JOBS = [
    (name, fn)
    for module in (cases, collaboration, delivery)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "path"]
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, fn", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_udfs(spark, data_dir, name, fn):
    text = plan_text(fn(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in text


FACT_TABLES = ("case_events", "collaborations", "surveys", "plan_items", "deliveries")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def plan_nodes(text: str) -> list[tuple[int, str]]:
    """(depth, node text) per line of a plan tree string."""
    nodes = []
    for line in text.splitlines():
        for marker in ("+- ", ":- "):
            pos = line.find(marker)
            if pos >= 0 and set(line[:pos]) <= {" ", ":"}:
                nodes.append((pos // 3 + 1, line[pos + 3 :]))
                break
        else:
            if line and not line.startswith((" ", ":")):
                nodes.append((0, line))
    return nodes


def children(nodes, i):
    depth = nodes[i][0]
    out = []
    for j in range(i + 1, len(nodes)):
        if nodes[j][0] <= depth:
            break
        if nodes[j][0] == depth + 1:
            out.append(j)
    return out


def aggregated_on_every_path(nodes, i) -> bool:
    """Every path from node ``i`` down to a fact-table scan passes an aggregate."""
    name = nodes[i][1]
    if name.startswith(AGGREGATES):
        return True
    kids = children(nodes, i)
    if not kids:
        return not any(f"{t}.parquet" in name or f"{t}]" in name for t in FACT_TABLES)
    return all(aggregated_on_every_path(nodes, k) for k in kids)


@pytest.mark.parametrize("name, fn", JOBS, ids=[n for n, _ in JOBS])
def test_single_partition_only_after_aggregation(spark, data_dir, name, fn):
    nodes = plan_nodes(plan_text(fn(spark, os.path.join(data_dir, "sf0.001"))))
    for i, (_, node) in enumerate(nodes):
        if node.startswith("Exchange SinglePartition"):
            assert all(aggregated_on_every_path(nodes, k) for k in children(nodes, i)), node


def test_cutoff_is_pushed_to_the_scan(spark, data_dir):
    text = plan_text(cases.case_events_latest(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThan(ingested_at" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(cases.monthly_active_users(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in text.splitlines() if "case_events.parquet" in line][0]
    assert "lost_days" not in scan and "rejection_reasons" not in scan


def test_single_partition_check_sees_both_cases(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    path = os.path.join(data_dir, "sf0.001")
    good = plan_nodes(plan_text(cases.idle_days_histogram(spark, path)))
    singles = [i for i, (_, n) in enumerate(good) if n.startswith("Exchange SinglePartition")]
    assert singles and all(aggregated_on_every_path(good, k) for i in singles for k in children(good, i))
    raw = spark.read.parquet(os.path.join(path, "case_events.parquet"))
    numbered = raw.withColumn("n", F.row_number().over(Window.orderBy("changed_at")))
    bad = plan_nodes(plan_text(numbered))
    singles = [i for i, (_, n) in enumerate(bad) if n.startswith("Exchange SinglePartition")]
    assert singles and not all(aggregated_on_every_path(bad, k) for i in singles for k in children(bad, i))


def test_history_shuffles_once_by_case_when_no_case_is_hot(spark, data_dir):
    text = plan_text(cases.status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    by_case = [line for line in text.splitlines() if "Exchange hashpartitioning(case_id" in line]
    by_event = [line for line in text.splitlines() if "Exchange hashpartitioning(event_id" in line]
    assert len(by_case) == 1 and len(by_event) == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_history_sorts_each_case_once(spark, data_dir):
    text = plan_text(cases.status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    by_case = [line for line in text.splitlines() if "Sort [case_id" in line]
    assert len(by_case) == 1 and "changed_at" in by_case[0] and "DESC" in by_case[0]


def test_industry_lists_stay_behind_when_unread(spark, data_dir):
    text = plan_text(cases.status_transitions(spark, os.path.join(data_dir, "sf0.001")))
    # everything above the choice of the newest version does without them
    above, _, below = text.rpartition("Window [row_number()")
    assert "industries" in below and "industries" not in above


def test_events_move_once_before_they_are_copied_into_scopes(spark, data_dir):
    from caseflow.operators import events as ev
    from caseflow.operators import history
    from caseflow.plans.common import beside_case, enriched_events, tables

    status = ev.status_events(enriched_events(tables(spark, os.path.join(data_dir, "sf0.001"))))
    text = plan_text(history.status_history(ev.fan_out_scopes(beside_case(status, None)), by=["scope"], hot_case_rows=None))
    assert "Exchange hashpartitioning(case_id" in text and "Exchange hashpartitioning(scope" not in text
    # events of cases that are large enough to be split are not gathered by case
    assert "hashpartitioning(case_id" not in plan_text(beside_case(status, 1000))
