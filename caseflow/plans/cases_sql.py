"""Expected results, as SQL in the DuckDB dialect, for the jobs in ``caseflow.plans.cases``.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. Shared steps are written once as common table expressions and
composed into each statement.
"""

from __future__ import annotations

REPORT_TS = "TIMESTAMP '2026-04-01 00:00:00'"
REPORT_DATE = "DATE '2026-04-01'"
ACTIVE = "('ASSESSING', 'CONTACTING', 'MAPPING', 'ASSISTING')"
STOCK = "['ASSESSING', 'CONTACTING', 'MAPPING', 'ASSISTING', 'COMPLETED', 'REJECTED', 'DELETED']"
NON_STATUS_KINDS = (
    "('TAKE_OWNERSHIP', 'PROCESS_CREATED', 'PROCESS_CHANGED', 'PROCESS_DELETED', "
    "'PROCESS_COMPLETED', 'PROCESS_AUTO_COMPLETED', 'PROCESS_CANCELLED')"
)
PROCESS_KINDS = (
    "('PROCESS_CREATED', 'PROCESS_CHANGED', 'PROCESS_DELETED', "
    "'PROCESS_COMPLETED', 'PROCESS_AUTO_COMPLETED', 'PROCESS_CANCELLED')"
)
IS_UNDO = "coalesce(event_kind = 'UNDO', false)"


CASE_EVENT_COLUMNS = (
    "event_id, case_id, org_id, owner_id, status, event_kind, changed_at, created_at, closed_at, "
    "rejection_reasons, headcount, lost_days, absence_pct, sector, industries, municipality_code, "
    "county_code, actor_id, actor_role, unit_name"
)


def newest_first(columns: str, key: str) -> str:
    """Newest ingest time first, then every other column ascending with nulls first."""
    rest = [c.strip() for c in columns.split(",") if c.strip() and c.strip() != key]
    return "ingested_at DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in rest)


# Version order per change log, as written into the statements below.
VERSION_ORDER: dict[str, str] = {"case_events": newest_first(CASE_EVENT_COLUMNS, "event_id")}


def latest_events_cte(name: str = "latest", cutoff: str | None = REPORT_TS) -> str:
    where = f"WHERE ingested_at < {cutoff}" if cutoff else ""
    return f"""{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {newest_first(CASE_EVENT_COLUMNS, "event_id")}) AS _rn
    FROM case_events {where}) WHERE _rn = 1)"""


def enriched_cte(name: str = "enriched", src: str = "latest") -> str:
    return f"""{name} AS (
  SELECT e.event_id, e.case_id, e.org_id, e.owner_id, e.status, e.event_kind, e.changed_at, e.created_at,
         e.closed_at, e.rejection_reasons, e.headcount, e.absence_pct, e.sector,
         coalesce(mc.new_code, e.municipality_code) AS municipality_code, e.county_code, e.actor_id,
         e.actor_role, e.unit_name,
         coalesce(lower(replace(CASE WHEN c.county_code IS NOT NULL AND c.region IS NULL THEN o.region
                                     ELSE c.region END, ' ', '_')), 'unknown') AS region,
         strftime(e.changed_at, '%Y-%m') AS month,
         e.primary_industry,
         CASE WHEN length(e.primary_industry) > 50 THEN substr(e.primary_industry, 1, 47) || '...'
              ELSE e.primary_industry END AS industry_short,
         CASE WHEN e.headcount IS NULL THEN 'unknown' WHEN e.headcount < 0 THEN NULL
              WHEN e.headcount = 0 THEN '0' WHEN e.headcount < 5 THEN '1-4' WHEN e.headcount < 20 THEN '5-19'
              WHEN e.headcount < 50 THEN '20-49' WHEN e.headcount < 100 THEN '50-99' ELSE '100+' END AS size_band
  FROM (SELECT *, CASE WHEN json_valid(industries) THEN json_extract_string(industries, '$[0].name') END
                  AS primary_industry
        FROM {src}
        WHERE municipality_code IS NOT NULL AND county_code IS NOT NULL
          AND industries IS DISTINCT FROM '[]') e
  LEFT JOIN counties c ON c.county_code = e.county_code
  LEFT JOIN region_overrides o ON o.municipality_code = e.municipality_code
  LEFT JOIN (SELECT previous_code, min(municipality_code) AS new_code FROM municipalities
             GROUP BY previous_code) mc ON mc.previous_code = e.municipality_code)"""


def status_events_cte(name: str = "status_ev", src: str = "enriched") -> str:
    return f"""{name} AS (
  SELECT * FROM {src} WHERE event_kind IS NULL OR event_kind NOT IN {NON_STATUS_KINDS})"""


def history_cte(name: str = "history", src: str = "status_ev", part: str = "case_id") -> str:
    order = "ORDER BY changed_at, event_id"
    return f"""{name}_noop AS (
  SELECT *, lag(status) OVER (PARTITION BY {part} {order}) AS _prev FROM {src}),
{name}_kept AS (
  SELECT * EXCLUDE (_prev) FROM {name}_noop WHERE NOT ({IS_UNDO} AND coalesce(status = _prev, false))),
{name}_depth AS (
  SELECT *, sum(CASE WHEN {IS_UNDO} THEN -1 ELSE 1 END) OVER (PARTITION BY {part} {order}
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _depth FROM {name}_kept),
{name}_floor AS (
  SELECT *, min(_depth) OVER (PARTITION BY {part} ORDER BY changed_at DESC, event_id DESC
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _floor FROM {name}_depth),
{name}_surv AS (
  SELECT * EXCLUDE (_depth, _floor) FROM {name}_floor WHERE NOT {IS_UNDO} AND _floor = _depth),
{name} AS (
  SELECT *, current_status IN {ACTIVE} AS is_active FROM (
    SELECT *, lag(status) OVER (PARTITION BY {part} {order}) AS previous_status,
           lag(changed_at) OVER (PARTITION BY {part} {order}) AS previous_changed_at,
           last_value(status) OVER (PARTITION BY {part} {order}
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_status
    FROM {name}_surv))"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


EVENTS = with_(latest_events_cte(), enriched_cte())
HISTORY = with_(latest_events_cte(), enriched_cte(), status_events_cte(), history_cte())


def _history_plus(*ctes: str) -> str:
    return with_(latest_events_cte(), enriched_cte(), status_events_cte(), history_cte(), *ctes)


CASE_EVENTS_LATEST = with_(latest_events_cte()) + "SELECT * FROM latest"

CASE_EVENTS_ENRICHED = EVENTS + "SELECT * FROM enriched"

EVENT_LOG_SPLIT = EVENTS + """SELECT event_id, case_id, event_kind, changed_at,
  CASE WHEN event_kind = 'TAKE_OWNERSHIP' THEN 'ownership'
       WHEN event_kind IN """ + PROCESS_KINDS + """ THEN 'process' ELSE 'status' END AS event_class
FROM enriched"""

ASSIGN_REGION = """SELECT p.county_code, p.municipality_code, c.county_name,
  coalesce(lower(replace(CASE WHEN c.county_code IS NOT NULL AND c.region IS NULL THEN o.region
                              ELSE c.region END, ' ', '_')), 'unknown') AS region,
  coalesce(mc.new_code, p.municipality_code) AS new_municipality_code
FROM (SELECT DISTINCT county_code, municipality_code FROM case_events
      WHERE county_code IS NOT NULL AND municipality_code IS NOT NULL) p
LEFT JOIN counties c ON c.county_code = p.county_code
LEFT JOIN region_overrides o ON o.municipality_code = p.municipality_code
LEFT JOIN (SELECT previous_code, min(municipality_code) AS new_code FROM municipalities
           GROUP BY previous_code) mc ON mc.previous_code = p.municipality_code"""

STATUS_HISTORY = HISTORY + """SELECT event_id, case_id, org_id, owner_id, status, event_kind, changed_at, created_at,
  closed_at, region, previous_status, previous_changed_at, current_status, is_active FROM history"""

UNDO_ANOMALY_CHECK = with_(
    latest_events_cte(),
    enriched_cte(),
    status_events_cte(),
    """scoped AS (SELECT 'ALL' AS scope, * FROM status_ev
  UNION ALL SELECT region AS scope, * FROM status_ev WHERE region <> 'unknown')""",
    f"""flagged AS (SELECT scope, {IS_UNDO} AND coalesce(status = lag(status) OVER (
    PARTITION BY scope, case_id ORDER BY changed_at, event_id), false) AS noop FROM scoped)""",
) + """SELECT scope, count(*) FILTER (WHERE noop)::BIGINT AS noop_undos, 10::BIGINT AS threshold,
  count(*) FILTER (WHERE noop) <= 10 AS passed FROM flagged GROUP BY scope"""

TRANSITIONS_CTE = """transitions AS (
  SELECT previous_status, status, count(*)::BIGINT AS transitions FROM history
  WHERE current_status <> 'DELETED' AND previous_status IS NOT NULL GROUP BY previous_status, status)"""

STATUS_TRANSITIONS = _history_plus(TRANSITIONS_CTE) + "SELECT * FROM transitions"

STATUS_NODE_TOTALS = _history_plus(TRANSITIONS_CTE) + """SELECT n.status, n.position::INT AS position,
  coalesce((SELECT sum(transitions) FROM transitions t WHERE t.status = n.status), 0)::BIGINT AS inflow,
  coalesce((SELECT sum(transitions) FROM transitions t WHERE t.previous_status = n.status), 0)::BIGINT AS outflow,
  (coalesce((SELECT sum(transitions) FROM transitions t WHERE t.status = n.status), 0)
   + CASE WHEN n.status = 'NEW' THEN coalesce((SELECT max(transitions) FROM transitions), 0) ELSE 0 END)::BIGINT
   AS label_total
FROM (VALUES ('NEW', 1), ('ASSESSING', 2), ('CONTACTING', 3), ('MAPPING', 4), ('ASSISTING', 5),
             ('COMPLETED', 6), ('REJECTED', 7)) n(status, position)"""

CASES_PER_STATUS = HISTORY + """SELECT current_status,
  list_position(['NEW', 'ASSESSING', 'CONTACTING', 'MAPPING', 'ASSISTING', 'COMPLETED', 'REJECTED', 'DELETED'],
                current_status)::INT AS position,
  count(DISTINCT case_id)::BIGINT AS cases
FROM history WHERE is_active GROUP BY current_status"""

ACTIVE_CASES_BY_REGION = HISTORY + """, cells AS (
  SELECT region, current_status, count(DISTINCT case_id)::BIGINT AS cases FROM history WHERE is_active
  GROUP BY region, current_status),
totals AS (
  SELECT region, count(DISTINCT case_id)::BIGINT AS region_total
  FROM history WHERE is_active GROUP BY region),
ranked AS (SELECT *, (row_number() OVER (ORDER BY region_total DESC, region))::INT AS region_rank FROM totals)
SELECT c.region, c.current_status, c.cases, r.region_total, r.region_rank
FROM cells c JOIN ranked r USING (region)"""

DROP_LONG_CLOSED_CASES = HISTORY + f"""SELECT event_id, case_id, status, changed_at, closed_at, previous_status,
  current_status FROM history
WHERE case_id NOT IN (SELECT case_id FROM history WHERE closed_at < {REPORT_TS} - INTERVAL 365 DAY)"""

RECENT_CASE_COHORT = HISTORY + f"""SELECT event_id, case_id, status, changed_at, created_at, previous_status,
  current_status FROM history
WHERE case_id NOT IN (SELECT case_id FROM history WHERE created_at < {REPORT_TS} - INTERVAL 730 DAY)"""


def _stock_sql(src: str, period: str, unit: str, last: str, scoped: bool) -> str:
    """Opening and closing stock per period and status (and scope) from signed changes."""
    scope_col = "scope, " if scoped else ""
    scopes = "(SELECT DISTINCT scope FROM src)" if scoped else "(SELECT 1 AS _one)"
    scope_sel = "s.scope, " if scoped else ""
    part = "scope, status" if scoped else "status"
    return f""", src AS (SELECT * FROM {src}),
changes AS (
  SELECT {scope_col}{period} AS p, status, 1 AS d FROM src
  UNION ALL SELECT {scope_col}{period} AS p, previous_status AS status, -1 AS d FROM src
  WHERE previous_status IS NOT NULL),
agg AS (SELECT {scope_col}p, status, sum(d) AS delta FROM changes WHERE status IN (SELECT unnest({STOCK}))
        GROUP BY ALL),
periods AS (SELECT unnest(generate_series((SELECT min({period}) FROM src)::TIMESTAMP, {last}::TIMESTAMP,
                                           INTERVAL 1 {unit}))::DATE AS p),
grid AS (SELECT {scope_sel}periods.p, st.status FROM {scopes} s, periods, (SELECT unnest({STOCK}) AS status) st),
filled AS (SELECT g.*, coalesce(a.delta, 0) AS delta FROM grid g LEFT JOIN agg a USING ({scope_col}p, status)),
stock AS (SELECT *, sum(delta) OVER (PARTITION BY {part} ORDER BY p) AS closing FROM filled)
"""


STATUS_STOCK_MONTHLY = (
    HISTORY
    + f""", kept AS (SELECT * FROM history WHERE case_id NOT IN (
  SELECT case_id FROM history WHERE closed_at < {REPORT_TS} - INTERVAL 365 DAY))"""
    + _stock_sql("kept", "date_trunc('month', changed_at)::DATE", "MONTH", REPORT_DATE, False)
    + f"""SELECT strftime(p, '%Y-%m') AS month, status, (closing - delta)::BIGINT AS opening,
  closing::BIGINT AS closing FROM stock WHERE p > {REPORT_DATE} - INTERVAL 12 MONTH"""
)

STATUS_STOCK_DAILY = (
    HISTORY
    + """, scoped AS (SELECT 'ALL' AS scope, * FROM history
  UNION ALL SELECT region AS scope, * FROM history WHERE region <> 'unknown')"""
    + _stock_sql("scoped", "changed_at::DATE", "DAY", REPORT_DATE, True)
    + """SELECT scope, p AS day, status, (closing - delta)::BIGINT AS opening, closing::BIGINT AS closing
FROM stock"""
)

STATUS_THROUGHPUT_MONTHLY = HISTORY + f""", counts AS (
  SELECT date_trunc('month', changed_at)::DATE AS p,
         count(*) FILTER (WHERE status = 'ASSISTING') AS entries,
         count(*) FILTER (WHERE previous_status = 'ASSISTING') AS exits
  FROM history GROUP BY ALL),
periods AS (SELECT unnest(generate_series((SELECT min(date_trunc('month', changed_at)) FROM history)::TIMESTAMP,
                                           {REPORT_TS}, INTERVAL 1 MONTH))::DATE AS p)
SELECT strftime(periods.p, '%Y-%m') AS month, coalesce(entries, 0)::BIGINT AS entries,
  coalesce(exits, 0)::BIGINT AS exits
FROM periods LEFT JOIN counts USING (p) WHERE periods.p > {REPORT_DATE} - INTERVAL 12 MONTH"""

COMPLETIONS_MONTHLY = HISTORY + """SELECT strftime(changed_at, '%Y-%m') AS month, count(*)::BIGINT AS completions
FROM history WHERE status = 'COMPLETED' GROUP BY ALL"""

BUCKETS_CTE = """buckets AS (
  SELECT *, (epoch_us(changed_at) - epoch_us(previous_changed_at)) / 1e6 AS dwell_seconds FROM history),
bucketed AS (
  SELECT *, CASE WHEN dwell_seconds >= 31536000 THEN 9 WHEN dwell_seconds >= 8640000 THEN 8
                 WHEN dwell_seconds >= 2592000 THEN 7 WHEN dwell_seconds >= 864000 THEN 6
                 WHEN dwell_seconds >= 86400 THEN 5 WHEN dwell_seconds >= 28800 THEN 4
                 WHEN dwell_seconds >= 3600 THEN 3 WHEN dwell_seconds >= 600 THEN 2
                 WHEN dwell_seconds >= 60 THEN 1 WHEN dwell_seconds >= 0 THEN 0 END::INT AS bucket
  FROM buckets)"""

DWELL_TIME_BUCKETS = _history_plus(BUCKETS_CTE) + """SELECT event_id, case_id, status, previous_status,
  dwell_seconds, bucket FROM bucketed"""

DWELL_TIME_DISTRIBUTION = _history_plus(BUCKETS_CTE) + """SELECT bucket,
  [0, 60, 600, 3600, 28800, 86400, 864000, 2592000, 8640000, 31536000][bucket + 1]::BIGINT AS lower_seconds,
  count(DISTINCT case_id)::BIGINT AS cases
FROM bucketed WHERE bucket IS NOT NULL GROUP BY bucket"""

DWELL_TIME_STATS_MONTHLY = _history_plus(BUCKETS_CTE) + """SELECT strftime(changed_at, '%Y-%m') AS month,
  count(dwell_seconds)::BIGINT AS n, avg(dwell_seconds / 86400.0) AS mean_days,
  median(dwell_seconds / 86400.0) AS median_days
FROM bucketed WHERE dwell_seconds IS NOT NULL GROUP BY ALL"""

DWELL_TIME_BY_STATUS = HISTORY + """SELECT previous_status AS status, count(*)::BIGINT AS n,
  avg((epoch_us(changed_at) - epoch_us(previous_changed_at)) / 86400e6) AS mean_days,
  median((epoch_us(changed_at) - epoch_us(previous_changed_at)) / 86400e6) AS median_days
FROM history WHERE previous_changed_at IS NOT NULL GROUP BY previous_status"""

CASE_CYCLE_TIME = HISTORY + """, last_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS rn
                 FROM history) WHERE rn = 1),
firsts AS (
  SELECT case_id, min(changed_at) FILTER (WHERE status = 'ASSISTING') AS first_assisting_at
  FROM history GROUP BY case_id),
per_case AS (
  SELECT l.region, strftime(l.created_at, '%Y-%m') AS cohort_month,
    (epoch_us(f.first_assisting_at) - epoch_us(l.created_at)) / 86400e6 AS days_to_assist,
    CASE WHEN l.status IN ('COMPLETED', 'REJECTED')
         THEN (epoch_us(l.changed_at) - epoch_us(l.created_at)) / 86400e6 END AS days_to_close
  FROM last_rows l JOIN firsts f USING (case_id))
SELECT region, cohort_month, count(*)::BIGINT AS cases,
  count(days_to_assist)::BIGINT AS assisted, avg(days_to_assist) AS mean_days_to_assist,
  median(days_to_assist) AS median_days_to_assist,
  count(days_to_close)::BIGINT AS closed, avg(days_to_close) AS mean_days_to_close,
  median(days_to_close) AS median_days_to_close
FROM per_case GROUP BY ALL"""

STATUS_CHANGE_DURATIONS = HISTORY + """, d AS (
  SELECT event_id, epoch_us(changed_at) - epoch_us(previous_changed_at) AS us FROM history
  WHERE previous_changed_at IS NOT NULL),
parts AS (
  SELECT *, floor(abs(us) / 1e6)::BIGINT AS s FROM d)
SELECT event_id, floor(us / 86400e6)::BIGINT AS days_floor, us / 86400e6 AS days, us / 3600e6 AS hours,
  (CASE WHEN us < 0 THEN '-' ELSE '' END) ||
  CASE WHEN s // 86400 > 0 THEN (s // 86400) || 'd ' || ((s % 86400) // 3600) || 'h ' || ((s % 3600) // 60) || 'm '
                                || (s % 60) || 's'
       WHEN (s % 86400) // 3600 > 0 THEN ((s % 86400) // 3600) || 'h ' || ((s % 3600) // 60) || 'm ' || (s % 60) || 's'
       WHEN (s % 3600) // 60 > 0 THEN ((s % 3600) // 60) || 'm ' || (s % 60) || 's'
       ELSE (s % 60) || 's' END AS text
FROM parts"""

OWNER_CASELOAD = HISTORY + """, last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS rn
                 FROM history WHERE current_status = 'ASSISTING') WHERE rn = 1),
loads AS (SELECT owner_id, count(DISTINCT case_id) AS caseload FROM last WHERE owner_id IS NOT NULL
          GROUP BY owner_id)
SELECT caseload::BIGINT AS caseload, count(*)::BIGINT AS owners,
  (SELECT avg(caseload) FROM loads) AS mean_caseload
FROM loads GROUP BY caseload"""

DELIVERIES_CLEAN_CTE = """deliveries_clean AS (
  SELECT delivery_id, case_id, service_id, service_name, module_id, status,
    CASE WHEN regexp_full_match(deadline, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(deadline, '%Y-%m-%d')::DATE END
      AS deadline,
    created_at, completed_at, changed_at, actor_id, actor_role
  FROM deliveries
  WHERE actor_id IS DISTINCT FROM 'SYSTEM'
    AND delivery_id NOT IN (SELECT delivery_id FROM deliveries
                            WHERE actor_id IS DISTINCT FROM 'SYSTEM' AND status = 'DELETED'))"""

OWNERSHIP_CTE = """ownership AS (SELECT * FROM enriched WHERE event_kind = 'TAKE_OWNERSHIP')"""

TIMELINE_CTE = f"""timeline_rows AS (
  SELECT case_id, 'status' AS source, 1 AS src, event_id AS row_id, status, changed_at AS time FROM history
  UNION ALL SELECT case_id, 'ownership', 2, event_id, status, changed_at FROM ownership
  UNION ALL SELECT case_id, 'delivery', 3, delivery_id, 'ASSISTING', changed_at FROM deliveries_clean),
timeline AS (
  SELECT case_id, row_number() OVER w AS seq, source, row_id, status, time,
         coalesce(lead(time) OVER w, {REPORT_TS}) AS next_at
  FROM timeline_rows WINDOW w AS (PARTITION BY case_id ORDER BY time, src, row_id))"""

ACTIVITY_TIMELINE = _history_plus(OWNERSHIP_CTE, DELIVERIES_CLEAN_CTE, TIMELINE_CTE) + """SELECT case_id,
  seq::BIGINT AS seq, source, row_id, status, time, next_at,
  floor((epoch_us(next_at) - epoch_us(time)) / 86400e6)::BIGINT AS gap_days
FROM timeline"""

LAST_ACTIVITY_CTE = f"""st AS (
  SELECT case_id, arg_max(status, (changed_at, event_id)) AS status_as_of, max(changed_at) AS last_status_at
  FROM history WHERE changed_at < {REPORT_TS} GROUP BY case_id),
own AS (SELECT case_id, max(changed_at) AS last_ownership_at FROM ownership WHERE changed_at < {REPORT_TS}
        GROUP BY case_id),
dl AS (SELECT case_id, max(changed_at) AS last_delivery_at FROM deliveries_clean WHERE changed_at < {REPORT_TS}
       GROUP BY case_id),
last_activity AS (
  SELECT st.case_id, status_as_of, last_status_at, last_ownership_at, last_delivery_at,
         greatest(last_status_at, coalesce(last_ownership_at, last_status_at),
                  coalesce(last_delivery_at, last_status_at)) AS last_activity_at
  FROM st LEFT JOIN own USING (case_id) LEFT JOIN dl USING (case_id)
  WHERE status_as_of IN {ACTIVE}),
idle AS (
  SELECT *, floor((epoch_us({REPORT_TS}) - epoch_us(last_activity_at)) / 86400e6)::BIGINT AS idle_days
  FROM last_activity)"""

LAST_ACTIVITY_AS_OF = _history_plus(OWNERSHIP_CTE, DELIVERIES_CLEAN_CTE, LAST_ACTIVITY_CTE) + "SELECT * FROM idle"

IDLE_DAYS_HISTOGRAM = _history_plus(OWNERSHIP_CTE, DELIVERIES_CLEAN_CTE, LAST_ACTIVITY_CTE) + """, b AS (
  SELECT min(idle_days) AS lo, max(idle_days) AS hi,
         ceil((max(idle_days) - min(idle_days) + 1) / 20.0)::BIGINT AS width FROM idle),
bins AS (SELECT unnest(range(0, ((hi - lo) // width) + 1)) AS bin, lo, width FROM b WHERE lo IS NOT NULL),
counts AS (SELECT ((idle_days - lo) // width) AS bin, count(*) AS cases FROM idle, b GROUP BY ALL)
SELECT bin::INT AS bin, (lo + bin * width)::BIGINT AS bin_start, (lo + bin * width + width - 1)::BIGINT AS bin_end,
  coalesce(cases, 0)::BIGINT AS cases
FROM bins LEFT JOIN counts USING (bin)"""

# Brute force: every stale row is joined with every calendar day it covers.
STALE_CASES_PER_DAY = _history_plus(OWNERSHIP_CTE, DELIVERIES_CLEAN_CTE, TIMELINE_CTE) + f""", stale_rows AS (
  SELECT * FROM timeline
  WHERE status IN {ACTIVE} AND floor((epoch_us(next_at) - epoch_us(time)) / 86400e6) > 30),
days AS (SELECT unnest(generate_series((SELECT min(changed_at)::DATE FROM history)::TIMESTAMP,
                                        {REPORT_TS}, INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT day, s.status FROM days, (SELECT unnest(['ASSESSING', 'CONTACTING', 'MAPPING', 'ASSISTING'])
                                          AS status) s)
SELECT g.day, g.status, count(r.case_id)::BIGINT AS stale
FROM grid g LEFT JOIN stale_rows r
  ON r.status = g.status AND r.time + INTERVAL 30 DAY < g.day::TIMESTAMP AND g.day::TIMESTAMP < r.next_at
GROUP BY g.day, g.status"""

LATEST_ROW_CTE = """latest_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS rn
                 FROM history) WHERE rn = 1)"""

PROFILE_SIZE_BANDS = _history_plus(LATEST_ROW_CTE) + """, bands AS (
  SELECT size_band, count(DISTINCT case_id)::BIGINT AS cases, min(headcount) AS mh FROM latest_rows
  WHERE size_band IS NOT NULL GROUP BY size_band)
SELECT size_band, cases,
  (row_number() OVER (ORDER BY size_band = 'unknown', mh NULLS LAST, size_band))::INT AS position FROM bands"""

PROFILE_ABSENCE_RATE = _history_plus(LATEST_ROW_CTE) + """SELECT floor(absence_pct)::BIGINT AS bin,
  count(*)::BIGINT AS cases,
  (SELECT avg(absence_pct) FROM latest_rows WHERE absence_pct IS NOT NULL) AS mean_pct
FROM latest_rows WHERE absence_pct IS NOT NULL GROUP BY ALL"""

PROFILE_SECTORS = _history_plus(LATEST_ROW_CTE) + """SELECT sector, count(DISTINCT case_id)::BIGINT AS cases,
  count(DISTINCT case_id) / sum(count(DISTINCT case_id)) OVER () AS share
FROM latest_rows WHERE sector IS NOT NULL GROUP BY sector"""

TOP_INDUSTRIES = _history_plus(LATEST_ROW_CTE) + """, c AS (
  SELECT primary_industry, count(DISTINCT case_id)::BIGINT AS cases FROM latest_rows
  WHERE primary_industry IS NOT NULL GROUP BY primary_industry),
r AS (SELECT *, row_number() OVER (ORDER BY cases DESC, primary_industry) AS rank FROM c)
SELECT rank::INT AS rank, primary_industry,
  CASE WHEN length(primary_industry) > 50 THEN substr(primary_industry, 1, 47) || '...' ELSE primary_industry END
    AS industry_short,
  cases FROM r WHERE rank <= 10"""

EXPLODED_CTE = """last_rejected AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS rn
                 FROM history WHERE status = 'REJECTED') WHERE rn = 1),
pieces AS (
  SELECT case_id, event_id,
    CASE WHEN rejection_reasons IS NULL THEN [NULL::VARCHAR]
         ELSE string_split(regexp_replace(regexp_replace(rejection_reasons, '^\\[', ''), '\\]$', ''), ',') END AS parts
  FROM last_rejected),
exploded AS (
  SELECT case_id, event_id, item::INT AS item, reason,
    CASE WHEN reason IS NULL THEN NULL
         ELSE upper(substr(replace(reason, '_', ' '), 1, 1)) || lower(substr(replace(reason, '_', ' '), 2)) END
      AS label
  FROM (SELECT case_id, event_id, unnest(range(1, len(parts) + 1)) AS item,
               unnest(list_transform(parts, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS reason
        FROM pieces))"""

REJECTION_REASONS_EXPLODED = _history_plus(EXPLODED_CTE) + "SELECT * FROM exploded"

REJECTION_MAIN_CAUSES = _history_plus(EXPLODED_CTE) + """, m AS (
  SELECT cause, count(*) AS mentions FROM exploded JOIN reason_causes USING (reason) GROUP BY cause)
SELECT cause, mentions::BIGINT AS mentions, 100.0 * mentions / sum(mentions) OVER () AS share_pct FROM m"""

REJECTION_REASON_SHARES = _history_plus(EXPLODED_CTE) + """, cur AS (
  SELECT * FROM exploded WHERE reason IN (SELECT reason FROM reason_causes))
SELECT reason, any_value(label) AS label, count(DISTINCT case_id)::BIGINT AS cases,
  100.0 * count(DISTINCT case_id) / (SELECT count(DISTINCT case_id) FROM cur) AS share_pct
FROM cur GROUP BY reason"""

RANK_REJECTION_REASONS = _history_plus(EXPLODED_CTE) + """, c AS (
  SELECT reason, count(DISTINCT case_id)::BIGINT AS cases FROM exploded WHERE reason IS NOT NULL GROUP BY reason)
SELECT reason, cases, (row_number() OVER (ORDER BY cases DESC, reason))::INT AS rank FROM c"""

USERS_PER_REGION = EVENTS + """SELECT region, count(DISTINCT actor_id)::BIGINT AS users FROM enriched
WHERE actor_id IS NOT NULL GROUP BY region"""

USERS_PER_REGION_UNIT = EVENTS + """SELECT region, unit_name, count(DISTINCT actor_id)::BIGINT AS users FROM enriched
WHERE unit_name IS NOT NULL AND actor_id IS NOT NULL
  AND changed_at >= (SELECT min(changed_at) FROM enriched WHERE unit_name IS NOT NULL)
GROUP BY region, unit_name"""

MONTHLY_ACTIVE_USERS = EVENTS + """SELECT month, count(DISTINCT actor_id)::BIGINT AS users FROM enriched
WHERE actor_id IS NOT NULL GROUP BY month"""

ROLE_EVENT_SHARE_MONTHLY = EVENTS + """SELECT month, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE actor_role = 'SUPERUSER')::BIGINT AS role_events,
  100.0 * count(*) FILTER (WHERE actor_role = 'SUPERUSER') / count(*) AS share_pct
FROM enriched GROUP BY month HAVING count(*) FILTER (WHERE actor_role = 'SUPERUSER') > 0"""

ROLE_USER_SHARE_MONTHLY = EVENTS + """SELECT month, count(DISTINCT actor_id)::BIGINT AS users,
  count(DISTINCT actor_id) FILTER (WHERE actor_role = 'SUPERUSER')::BIGINT AS role_users,
  100.0 * count(DISTINCT actor_id) FILTER (WHERE actor_role = 'SUPERUSER') / count(DISTINCT actor_id) AS share_pct
FROM enriched WHERE actor_id IS NOT NULL GROUP BY month
HAVING count(DISTINCT actor_id) FILTER (WHERE actor_role = 'SUPERUSER') > 0"""

PERIOD_EVENT_COUNT = HISTORY + """, rows AS (
  SELECT * FROM history WHERE changed_at > TIMESTAMP '2025-01-01 00:00:00'
                          AND changed_at < TIMESTAMP '2026-01-01 00:00:00')
SELECT 'ALL' AS status, count(*)::BIGINT AS events FROM rows
UNION ALL SELECT status, count(*)::BIGINT FROM rows GROUP BY status"""

ACTIVE_STATUS_EVENT_COUNT = HISTORY + """SELECT 'ASSISTING' AS status,
  count(*) FILTER (WHERE status = 'ASSISTING' AND is_active)::BIGINT AS events FROM history"""

PERIOD_SCORECARD = _history_plus(DELIVERIES_CLEAN_CTE) + """, bounds AS (
  SELECT DATE '2026-03-01' AS period_start, DATE '2026-04-01' AS period_end),
inp AS (SELECT * FROM history, bounds WHERE changed_at >= period_start AND changed_at < period_end),
svc AS (
  SELECT service_name,
    count(*) FILTER (WHERE status = 'DELIVERED' AND completed_at >= period_start AND completed_at < period_end)
      AS delivered,
    count(*) FILTER (WHERE created_at >= period_start AND created_at < period_end) AS created,
    count(*) FILTER (WHERE created_at >= period_start AND created_at < period_end AND status = 'DELIVERED'
                     AND completed_at IS NOT NULL
                     AND epoch_us(completed_at) - epoch_us(created_at) < 86400000000) AS backfilled
  FROM deliveries_clean, bounds GROUP BY service_name)
SELECT 'assisting_entries' AS metric, NULL::VARCHAR AS service_name, period_start, period_end,
  (SELECT count(*) FROM inp WHERE status = 'ASSISTING')::BIGINT AS value FROM bounds
UNION ALL SELECT 'completed_entries', NULL, period_start, period_end,
  (SELECT count(*) FROM inp WHERE status = 'COMPLETED')::BIGINT FROM bounds
UNION ALL SELECT 'delivered', service_name, period_start, period_end, delivered::BIGINT FROM svc, bounds
UNION ALL SELECT 'created', service_name, period_start, period_end, created::BIGINT FROM svc, bounds
UNION ALL SELECT 'backfilled', service_name, period_start, period_end, backfilled::BIGINT FROM svc, bounds"""

PERIOD_HISTORY = HISTORY + """, periods AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH))::DATE AS p),
counts AS (
  SELECT date_trunc('month', changed_at)::DATE AS p,
         count(*) FILTER (WHERE status = 'ASSISTING') AS a, count(*) FILTER (WHERE status = 'COMPLETED') AS c
  FROM history GROUP BY ALL)
SELECT periods.p AS period_start, coalesce(a, 0)::BIGINT AS assisting_entries,
  coalesce(c, 0)::BIGINT AS completed_entries
FROM periods LEFT JOIN counts USING (p)"""

REOPENED_CASES = _history_plus(
    f"""turns AS (SELECT *, lag(closed) OVER (PARTITION BY case_id ORDER BY changed_at, event_id) AS was_closed
  FROM (SELECT *, status IN ('COMPLETED', 'REJECTED') AS closed FROM history
        WHERE status IN {ACTIVE} OR status IN ('COMPLETED', 'REJECTED')))"""
) + """SELECT month, region,
  count(DISTINCT case_id) FILTER (WHERE closed) AS closed_cases,
  count(DISTINCT case_id) FILTER (WHERE NOT closed) AS reopened_cases
FROM turns WHERE (closed AND was_closed IS NOT TRUE) OR (NOT closed AND was_closed) GROUP BY month, region"""

# Every start of an active stretch is tried as the peak, counting the stretches around it.
ORGANISATION_CASE_OVERLAP = _history_plus(
    f"""stretches AS (SELECT * FROM (
    SELECT org_id, case_id, status, changed_at AS since,
           coalesce(lead(changed_at) OVER (PARTITION BY case_id ORDER BY changed_at, event_id), TIMESTAMP '9999-01-01') AS until
    FROM history) WHERE status IN {ACTIVE} AND since < until)""",
    """levels AS (SELECT a.org_id, a.since, count(DISTINCT b.case_id) AS level
  FROM (SELECT DISTINCT org_id, since FROM stretches) a
  JOIN stretches b ON b.org_id = a.org_id AND b.since <= a.since AND a.since < b.until GROUP BY a.org_id, a.since)""",
    """peaks AS (SELECT org_id, level, since FROM levels
  QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY level DESC, since) = 1)""",
) + """SELECT h.org_id, count(DISTINCT case_id) AS cases, coalesce(any_value(p.level), 0) AS peak_active,
  any_value(p.since) AS peak_at, count(DISTINCT case_id) FILTER (WHERE is_active) AS active_now
FROM history h LEFT JOIN peaks p ON p.org_id = h.org_id GROUP BY h.org_id"""

ABSENCE_CHANGE_BY_OUTCOME = _history_plus(
    """ranked AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at, event_id) AS place,
    row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS place_from_end,
    bool_or(status = 'ASSISTING') OVER (PARTITION BY case_id) AS assisted
  FROM history WHERE current_status IN ('COMPLETED', 'REJECTED'))""",
) + """SELECT z.sector, z.assisted, count(*) AS cases, avg(a.absence_pct) AS mean_before, avg(z.absence_pct) AS mean_after,
  count(*) FILTER (WHERE z.absence_pct < a.absence_pct) AS fell
FROM ranked a JOIN ranked z ON a.case_id = z.case_id AND a.place = 1 AND z.place_from_end = 1
WHERE NOT isnan(a.absence_pct) AND NOT isnan(z.absence_pct) AND z.sector IS NOT NULL GROUP BY z.sector, z.assisted"""

REVISION_MONTHS = [f"2025-{m:02}" for m in range(4, 13)] + [f"2026-{m:02}" for m in range(1, 5)]


def _snapshot_ctes(month: str) -> list[str]:
    """The status history as known when a month began."""
    name = "known_" + month.replace("-", "_")
    return [
        latest_events_cte(f"{name}_latest", f"TIMESTAMP '{month}-01'"),
        enriched_cte(f"{name}_enriched", f"{name}_latest"),
        status_events_cte(f"{name}_events", f"{name}_enriched"),
        history_cte(name, f"{name}_events"),
    ]


PUBLISHED_FIGURE_REVISIONS = with_(*(cte for month in REVISION_MONTHS[1:] for cte in _snapshot_ctes(month))) + """
SELECT month, status, published, restated, restated - published AS revision FROM (""" + " UNION ALL ".join(
    f"""SELECT '{month}' AS month, s.status,
  (SELECT count(*) FROM known_{after.replace("-", "_")} h WHERE h.month = '{month}' AND h.status = s.status) AS published,
  (SELECT count(*) FROM known_2026_04 h WHERE h.month = '{month}' AND h.status = s.status) AS restated
FROM (VALUES ('ASSISTING'), ('COMPLETED')) s(status)"""
    for month, after in zip(REVISION_MONTHS, REVISION_MONTHS[1:])
) + ")"

ORGANISATION_HISTORY = EVENTS + """, filled AS (
  SELECT org_id, changed_at, event_id,
         last_value(headcount IGNORE NULLS) OVER w AS headcount, last_value(sector IGNORE NULLS) OVER w AS sector,
         last_value(primary_industry IGNORE NULLS) OVER w AS primary_industry,
         last_value(municipality_code IGNORE NULLS) OVER w AS municipality_code
  FROM enriched WINDOW w AS (PARTITION BY org_id ORDER BY changed_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
instants AS (
  SELECT *, (headcount, sector, primary_industry, municipality_code) AS state FROM filled
  QUALIFY row_number() OVER (PARTITION BY org_id, changed_at ORDER BY event_id DESC) = 1),
starts AS (
  SELECT * FROM instants
  QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY changed_at) = 1
       OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY org_id ORDER BY changed_at))
SELECT org_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY org_id ORDER BY changed_at) AS valid_to,
       headcount, sector, primary_industry, municipality_code FROM starts"""

ORACLES: dict[str, str] = {
    "case_events_latest": CASE_EVENTS_LATEST,
    "case_events_enriched": CASE_EVENTS_ENRICHED,
    "event_log_split": EVENT_LOG_SPLIT,
    "assign_region": ASSIGN_REGION,
    "status_history": STATUS_HISTORY,
    "undo_anomaly_check": UNDO_ANOMALY_CHECK,
    "status_transitions": STATUS_TRANSITIONS,
    "status_node_totals": STATUS_NODE_TOTALS,
    "cases_per_status": CASES_PER_STATUS,
    "active_cases_by_region": ACTIVE_CASES_BY_REGION,
    "drop_long_closed_cases": DROP_LONG_CLOSED_CASES,
    "recent_case_cohort": RECENT_CASE_COHORT,
    "status_stock_monthly": STATUS_STOCK_MONTHLY,
    "status_stock_daily": STATUS_STOCK_DAILY,
    "status_throughput_monthly": STATUS_THROUGHPUT_MONTHLY,
    "completions_monthly": COMPLETIONS_MONTHLY,
    "dwell_time_buckets": DWELL_TIME_BUCKETS,
    "dwell_time_distribution": DWELL_TIME_DISTRIBUTION,
    "dwell_time_stats_monthly": DWELL_TIME_STATS_MONTHLY,
    "dwell_time_by_status": DWELL_TIME_BY_STATUS,
    "case_cycle_time": CASE_CYCLE_TIME,
    "reopened_cases": REOPENED_CASES,
    "organisation_case_overlap": ORGANISATION_CASE_OVERLAP,
    "absence_change_by_outcome": ABSENCE_CHANGE_BY_OUTCOME,
    "published_figure_revisions": PUBLISHED_FIGURE_REVISIONS,
    "organisation_history": ORGANISATION_HISTORY,
    "status_change_durations": STATUS_CHANGE_DURATIONS,
    "owner_caseload": OWNER_CASELOAD,
    "activity_timeline": ACTIVITY_TIMELINE,
    "last_activity_as_of": LAST_ACTIVITY_AS_OF,
    "idle_days_histogram": IDLE_DAYS_HISTOGRAM,
    "stale_cases_per_day": STALE_CASES_PER_DAY,
    "profile_size_bands": PROFILE_SIZE_BANDS,
    "profile_absence_rate": PROFILE_ABSENCE_RATE,
    "profile_sectors": PROFILE_SECTORS,
    "top_industries": TOP_INDUSTRIES,
    "rejection_reasons_exploded": REJECTION_REASONS_EXPLODED,
    "rejection_main_causes": REJECTION_MAIN_CAUSES,
    "rejection_reason_shares": REJECTION_REASON_SHARES,
    "rank_rejection_reasons": RANK_REJECTION_REASONS,
    "users_per_region": USERS_PER_REGION,
    "users_per_region_unit": USERS_PER_REGION_UNIT,
    "monthly_active_users": MONTHLY_ACTIVE_USERS,
    "role_event_share_monthly": ROLE_EVENT_SHARE_MONTHLY,
    "role_user_share_monthly": ROLE_USER_SHARE_MONTHLY,
    "period_event_count": PERIOD_EVENT_COUNT,
    "active_status_event_count": ACTIVE_STATUS_EVENT_COUNT,
    "period_scorecard": PERIOD_SCORECARD,
    "period_history": PERIOD_HISTORY,
}
