"""Expected results, as SQL in the DuckDB dialect, for the jobs in ``caseflow.plans.delivery``."""

from __future__ import annotations

from caseflow.plans.cases_sql import DELIVERIES_CLEAN_CTE, REPORT_DATE, REPORT_TS, with_

CLEAN = with_(DELIVERIES_CLEAN_CTE)

DELIVERIES_CLEAN = CLEAN + "SELECT * FROM deliveries_clean"

_MONTHS = f"""months AS (
  SELECT unnest(generate_series((SELECT min(date_trunc('month', changed_at)) FROM deliveries_clean),
                                {REPORT_TS}, INTERVAL 1 MONTH))::DATE AS m),
delivered AS (SELECT * FROM deliveries_clean WHERE status = 'DELIVERED')"""

DELIVERIES_MONTHLY = CLEAN + ", " + _MONTHS + f""", counts AS (
  SELECT date_trunc('month', completed_at)::DATE AS m, count(*) AS n FROM delivered
  WHERE completed_at IS NOT NULL GROUP BY ALL)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(n, 0)::BIGINT AS delivered
FROM months LEFT JOIN counts USING (m) WHERE months.m > {REPORT_DATE} - INTERVAL 12 MONTH"""

DELIVERIES_BY_SERVICE_MONTHLY = CLEAN + ", " + _MONTHS + f""", counts AS (
  SELECT service_name, date_trunc('month', completed_at)::DATE AS m, count(*) AS n FROM delivered
  WHERE completed_at IS NOT NULL GROUP BY ALL),
services AS (SELECT DISTINCT service_name FROM delivered)
SELECT s.service_name, strftime(months.m, '%Y-%m') AS month, coalesce(c.n, 0)::BIGINT AS delivered
FROM services s CROSS JOIN months LEFT JOIN counts c ON c.service_name = s.service_name AND c.m = months.m
WHERE months.m > {REPORT_DATE} - INTERVAL 12 MONTH"""

DEADLINE_SLIP_HISTOGRAM = CLEAN + """SELECT (completed_at::DATE - deadline)::INT AS slip_days,
  count(*)::BIGINT AS deliveries
FROM deliveries_clean WHERE status = 'DELIVERED' AND deadline IS NOT NULL AND completed_at IS NOT NULL
GROUP BY ALL"""

ROLE_DELIVERY_SHARE_MONTHLY = CLEAN + """SELECT strftime(changed_at, '%Y-%m') AS month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE actor_role = 'SUPERUSER')::BIGINT AS role_rows,
  100.0 * count(*) FILTER (WHERE actor_role = 'SUPERUSER') / count(*) AS share_pct
FROM deliveries_clean WHERE status = 'DELIVERED' GROUP BY ALL
HAVING count(*) FILTER (WHERE actor_role = 'SUPERUSER') > 0"""

LATEST_DELIVERY_STATE = CLEAN + """SELECT case_id, service_id, module_id, delivery_id, service_name, status, deadline,
  completed_at, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY case_id, service_id, module_id
                                   ORDER BY changed_at DESC, delivery_id DESC) AS rn
      FROM deliveries_clean) WHERE rn = 1"""

_LAST_PER_SERVICE = """last_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id, service_id
                                              ORDER BY changed_at DESC, delivery_id DESC) AS rn
                 FROM deliveries_clean) WHERE rn = 1)"""

CASES_PER_SERVICE_STATUS = with_(DELIVERIES_CLEAN_CTE, _LAST_PER_SERVICE) + """SELECT service_name, status,
  count(DISTINCT case_id)::BIGINT AS cases FROM last_rows GROUP BY ALL"""

RANK_SERVICE_STATUS = with_(DELIVERIES_CLEAN_CTE, _LAST_PER_SERVICE) + """SELECT service_name, status,
  count(*)::BIGINT AS rows,
  (row_number() OVER (ORDER BY count(*), service_name, status))::INT AS rank
FROM last_rows GROUP BY service_name, status"""

BACKFILLED_DELIVERIES = CLEAN + """SELECT delivery_id, case_id, service_name, created_at, completed_at, changed_at
FROM deliveries_clean WHERE status = 'DELIVERED' AND completed_at IS NOT NULL
  AND epoch_us(completed_at) - epoch_us(created_at) < 86400000000"""

PERIOD_SERVICE_COUNTS = CLEAN + """SELECT service_name,
  count(*) FILTER (WHERE status = 'DELIVERED' AND completed_at >= TIMESTAMP '2026-03-01'
                   AND completed_at < TIMESTAMP '2026-04-01')::BIGINT AS delivered,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-01' AND created_at < TIMESTAMP '2026-04-01')::BIGINT
    AS created,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-01' AND created_at < TIMESTAMP '2026-04-01'
                   AND status = 'DELIVERED' AND completed_at IS NOT NULL
                   AND epoch_us(completed_at) - epoch_us(created_at) < 86400000000)::BIGINT AS backfilled
FROM deliveries_clean GROUP BY service_name"""

DELIVERY_LEAD_TIME_BY_SERVICE = CLEAN + """, d AS (
  SELECT service_name, (epoch_us(completed_at) - epoch_us(created_at)) / 86400e6 AS days,
         epoch_us(completed_at) - epoch_us(created_at) < 86400000000 AS fast
  FROM deliveries_clean WHERE status = 'DELIVERED' AND completed_at IS NOT NULL)
SELECT service_name, count(*)::BIGINT AS delivered, avg(days) AS mean_days, median(days) AS median_days,
  count(*) FILTER (WHERE fast)::BIGINT AS backfilled
FROM d GROUP BY service_name"""

ORACLES: dict[str, str] = {
    "deliveries_clean": DELIVERIES_CLEAN,
    "deliveries_monthly": DELIVERIES_MONTHLY,
    "deliveries_by_service_monthly": DELIVERIES_BY_SERVICE_MONTHLY,
    "deadline_slip_histogram": DEADLINE_SLIP_HISTOGRAM,
    "role_delivery_share_monthly": ROLE_DELIVERY_SHARE_MONTHLY,
    "latest_delivery_state": LATEST_DELIVERY_STATE,
    "cases_per_service_status": CASES_PER_SERVICE_STATUS,
    "rank_service_status": RANK_SERVICE_STATUS,
    "backfilled_deliveries": BACKFILLED_DELIVERIES,
    "period_service_counts": PERIOD_SERVICE_COUNTS,
    "delivery_lead_time_by_service": DELIVERY_LEAD_TIME_BY_SERVICE,
}
