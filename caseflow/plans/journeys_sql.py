"""Expected results, as SQL in the DuckDB dialect, for the jobs in ``caseflow.plans.journeys``
and for jobs that need the same steps."""

from __future__ import annotations

from caseflow.plans.cases_sql import ACTIVE, DELIVERIES_CLEAN_CTE, HISTORY, REPORT_TS, enriched_cte, history_cte, latest_events_cte, status_events_cte, with_
from caseflow.plans.collaboration_sql import COLLAB_CTES

CLOSED = "('COMPLETED', 'REJECTED')"
LAST = "ORDER BY changed_at DESC, event_id DESC"
PATHS = """, steps AS (SELECT * FROM history WHERE previous_status IS DISTINCT FROM status),
paths AS (
  SELECT case_id, any_value(current_status) AS current_status, list(status ORDER BY changed_at, event_id) AS path,
         date_diff('microsecond', min(changed_at), max(changed_at)) / 86400000000.0 AS days
  FROM steps GROUP BY case_id)
"""

CASE_CLOSURE_CURVE = HISTORY + f""", numbered AS (
  SELECT *, row_number() OVER (PARTITION BY case_id {LAST}) AS back,
         min(CASE WHEN status NOT IN {CLOSED} THEN 0 ELSE 1 END) OVER (PARTITION BY case_id {LAST}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_last_run
  FROM history WHERE current_status <> 'DELETED'),
cases AS (
  SELECT case_id, max(region) FILTER (WHERE back = 1) AS region, max(created_at) FILTER (WHERE back = 1) AS created_at,
         min(changed_at) FILTER (WHERE in_last_run = 1) AS closed_at
  FROM numbered GROUP BY case_id),
dated AS (
  SELECT *, greatest(0, floor(date_diff('microsecond', created_at, coalesce(closed_at, {REPORT_TS})) / 86400000000.0))::BIGINT AS days
  FROM cases),
scoped AS (SELECT 'ALL' AS segment, * FROM dated UNION ALL SELECT region, * FROM dated WHERE region <> 'unknown'),
points AS (SELECT segment, days, count(*) AS closed FROM scoped WHERE closed_at IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT p.segment, p.days, p.closed, count(*) AS at_risk FROM points p JOIN scoped s ON s.segment = p.segment AND s.days >= p.days
  GROUP BY ALL)
SELECT segment, days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY segment ORDER BY days) AS open_share
FROM risks"""

CASE_OUTCOME_FORECAST = HISTORY + f""", kept AS (SELECT * FROM history WHERE current_status <> 'DELETED'),
step AS (
  SELECT previous_status AS s, status AS t, count(*) AS n,
         sum(date_diff('microsecond', previous_changed_at, changed_at) / 86400000000.0) AS days
  FROM kept WHERE previous_status IS NOT NULL AND previous_status NOT IN {CLOSED} GROUP BY ALL),
share AS (SELECT s, t, n / sum(n) OVER (PARTITION BY s) AS p FROM step),
stay AS (SELECT s, sum(days) / sum(n) AS days FROM step GROUP BY s),
statuses AS (SELECT unnest(['NEW', 'ASSESSING', 'CONTACTING', 'MAPPING', 'ASSISTING']) AS s),
-- where cases from each status are after ever more steps
walk AS (
  WITH RECURSIVE w(k, start, here, p) AS (
    SELECT 0, s, s, 1.0::DOUBLE FROM statuses
    UNION ALL
    SELECT k + 1, start, t, sum(w.p * share.p) FROM w JOIN share ON share.s = w.here WHERE k < 3000 GROUP BY k, start, t)
  SELECT * FROM w)
SELECT st.s AS status, (SELECT count(DISTINCT case_id) FROM kept WHERE current_status = st.s) AS open_cases,
       coalesce((SELECT sum(p) FROM walk WHERE start = st.s AND here = 'COMPLETED'), 0) AS p_completed,
       coalesce((SELECT sum(p) FROM walk WHERE start = st.s AND here = 'REJECTED'), 0) AS p_rejected,
       CASE WHEN (SELECT sum(p) FROM walk WHERE start = st.s AND here IN {CLOSED}) > 0.999999
            THEN (SELECT sum(p * stay.days) FROM walk JOIN stay ON stay.s = walk.here WHERE start = st.s) END AS expected_days
FROM statuses st"""

COMMON_CASE_PATHS = HISTORY + PATHS + f""", closed AS (SELECT array_to_string(path, ' > ') AS path, days FROM paths WHERE current_status IN {CLOSED})
SELECT row_number() OVER (ORDER BY count(*) DESC, path) AS rank, path, count(*) AS cases,
       count(*) / (SELECT count(*) FROM closed) AS share, median(days) AS median_days
FROM closed GROUP BY path ORDER BY rank LIMIT 20"""

DELIVERY_CASE_STATUS = with_(DELIVERIES_CLEAN_CTE, latest_events_cte(), enriched_cte(), status_events_cte(), history_cte()) + """, last_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id, service_id, module_id
                                              ORDER BY changed_at DESC, delivery_id DESC) AS rn FROM deliveries_clean)
  WHERE rn = 1 AND status = 'DELIVERED' AND completed_at IS NOT NULL)
SELECT d.case_id, d.service_id, d.module_id, d.completed_at, h.status AS case_status, h.owner_id, h.changed_at AS status_since,
       h.status <> 'ASSISTING' AS outside_assistance
FROM last_rows d LEFT JOIN history h ON h.case_id = d.case_id AND h.changed_at <= d.completed_at
QUALIFY row_number() OVER (PARTITION BY d.case_id, d.service_id, d.module_id ORDER BY h.changed_at DESC, h.event_id DESC) = 1"""

CASE_OVERVIEW = with_(*COLLAB_CTES, DELIVERIES_CLEAN_CTE, latest_events_cte(), enriched_cte(), status_events_cte(), history_cte()) + f""", last_rows AS (
  SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY case_id {LAST}) = 1)
SELECT case_id, org_id, region, current_status, created_at,
  (SELECT min(changed_at) FROM history h WHERE h.case_id = c.case_id AND status = 'ASSISTING') AS first_assisted_at,
  (SELECT count(*) FROM collab x WHERE x.case_id = c.case_id) AS collaborations,
  (SELECT count(*) FROM collab x WHERE x.case_id = c.case_id AND status = 'ACTIVE') AS active_collaborations,
  (SELECT count(*) FROM surveys_cur x WHERE x.case_id = c.case_id AND status = 'CLOSED' AND survey_type = 'NEEDS_ASSESSMENT') AS closed_assessments,
  (SELECT count(*) FROM surveys_cur x WHERE x.case_id = c.case_id AND status = 'CLOSED' AND survey_type = 'EVALUATION') AS closed_evaluations,
  (SELECT count(DISTINCT plan_id) FROM items_cur x WHERE x.case_id = c.case_id) AS plans,
  (SELECT count(*) FROM (SELECT * FROM deliveries_clean QUALIFY row_number() OVER (
      PARTITION BY case_id, service_id, module_id ORDER BY changed_at DESC, delivery_id DESC) = 1) x
   WHERE x.case_id = c.case_id AND status = 'DELIVERED') AS delivered_modules
FROM last_rows c"""

IDLE_CASE_ALERTS = with_(DELIVERIES_CLEAN_CTE, latest_events_cte(), enriched_cte(), status_events_cte(), history_cte()) + f""", times AS (
  SELECT DISTINCT case_id, time FROM (
    SELECT case_id, changed_at AS time FROM history
    UNION ALL SELECT case_id, changed_at FROM enriched WHERE event_kind = 'TAKE_OWNERSHIP'
    UNION ALL SELECT case_id, changed_at FROM deliveries_clean) WHERE time < {REPORT_TS}),
gaps AS (SELECT *, lead(time) OVER (PARTITION BY case_id ORDER BY time) AS resumed_at FROM times),
idle AS (
  SELECT *, (SELECT max_by(status, (changed_at, event_id)) FROM history h
             WHERE h.case_id = g.case_id AND h.changed_at <= g.time) AS status
  FROM gaps g WHERE date_diff('microsecond', time, coalesce(resumed_at, {REPORT_TS})) >= 31 * 86400000000)
SELECT case_id, time AS last_activity_at, status, time + INTERVAL 31 DAY AS alert_at, resumed_at
FROM idle WHERE status IN {ACTIVE}"""

COMPLETE_LEFTOVER_COLLABORATIONS = with_(*COLLAB_CTES, latest_events_cte(), enriched_cte(), status_events_cte(), history_cte()) + f""", completed AS (
  SELECT case_id, max(changed_at) AS case_completed_at FROM history
  WHERE current_status = 'COMPLETED' AND status = 'COMPLETED' AND previous_status IS DISTINCT FROM 'COMPLETED' GROUP BY case_id)
SELECT collaboration_id, case_id, created_at, case_completed_at, {REPORT_TS} AS completed_at
FROM collab JOIN completed USING (case_id) WHERE status = 'ACTIVE'"""

ORACLES: dict[str, str] = {
    "case_closure_curve": CASE_CLOSURE_CURVE,
    "case_outcome_forecast": CASE_OUTCOME_FORECAST,
    "common_case_paths": COMMON_CASE_PATHS,
    "delivery_case_status": DELIVERY_CASE_STATUS,
    "case_overview": CASE_OVERVIEW,
    "complete_leftover_collaborations": COMPLETE_LEFTOVER_COLLABORATIONS,
    "idle_case_alerts": IDLE_CASE_ALERTS,
}
