"""Expected results, as SQL in the DuckDB dialect, for the jobs in ``caseflow.plans.collaboration``
and for the plan report.

Collaboration pages read the event log without an ingest cutoff.
"""

from __future__ import annotations

from caseflow.plans.cases_sql import enriched_cte, latest_events_cte, newest_first, with_

TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
COLLABORATION_COLUMNS = "collaboration_id, case_id, name, status, created_at, completed_at, changed_at"
SURVEY_COLUMNS = "survey_id, collaboration_id, survey_type, status, has_answers, created_at, completed_at, changed_at"
PLAN_ITEM_COLUMNS = "item_id, plan_id, collaboration_id, topic, status, included, start_date, end_date, changed_at"

VERSION_ORDER: dict[str, str] = {
    "collaborations": newest_first(COLLABORATION_COLUMNS, "collaboration_id"),
    "surveys": newest_first(SURVEY_COLUMNS, "survey_id"),
    "plan_items": newest_first(PLAN_ITEM_COLUMNS, "item_id"),
}

COLLAB_CTES = (
    latest_events_cte("latest_all", cutoff=None),
    enriched_cte("enriched_all", "latest_all"),
    """case_attrs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, event_id DESC) AS _rn
                 FROM enriched_all) WHERE _rn = 1)""",
    f"""collab_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collaboration_id
                   ORDER BY {newest_first(COLLABORATION_COLUMNS, "collaboration_id")}) AS _rn
                 FROM collaborations) WHERE _rn = 1 AND status IS DISTINCT FROM 'DELETED')""",
    """collab AS (
  SELECT c.collaboration_id, c.case_id, c.status, c.created_at, c.completed_at, a.municipality_code, a.headcount,
         a.region, a.primary_industry, a.sector
  FROM collab_latest c JOIN case_attrs a ON a.case_id = c.case_id WHERE a.sector IS NOT NULL)""",
    f"""surveys_cur AS (
  SELECT s.survey_id, s.collaboration_id, s.survey_type, s.status, s.created_at, s.completed_at, s.changed_at,
         c.case_id, c.region, c.sector, c.primary_industry, c.status AS collaboration_status
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY survey_id
                             ORDER BY {newest_first(SURVEY_COLUMNS, "survey_id")}) AS _rn
                       FROM surveys) WHERE _rn = 1) s
  LEFT JOIN collab c ON c.collaboration_id = s.collaboration_id
  WHERE s.has_answers AND s.status IS DISTINCT FROM 'DELETED')""",
    f"""items_cur AS (
  SELECT i.item_id, i.plan_id, i.collaboration_id, i.topic, i.status, i.start_date, i.end_date,
         (i.end_date - i.start_date)::INT AS duration_days,
         c.case_id, c.region, c.sector, c.primary_industry, c.status AS collaboration_status
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                             ORDER BY {newest_first(PLAN_ITEM_COLUMNS, "item_id")}) AS _rn
                       FROM plan_items) WHERE _rn = 1) i
  LEFT JOIN collab c ON c.collaboration_id = i.collaboration_id
  WHERE i.included)""",
    """firsts AS (
  SELECT f.collaboration_id, f.survey_type, c.created_at, f.first_at, c.sector
  FROM (SELECT collaboration_id, survey_type, min(coalesce(completed_at, changed_at)) AS first_at
        FROM surveys_cur WHERE status = 'CLOSED' GROUP BY ALL) f
  JOIN collab c ON c.collaboration_id = f.collaboration_id
  WHERE f.first_at > c.created_at)""",
)

COLLAB = with_(*COLLAB_CTES)


def _collab_plus(*ctes: str) -> str:
    return with_(*COLLAB_CTES, *ctes)


def week_end(col: str) -> str:
    return f"({col}::DATE + ((8 - isodow({col})) % 7)::INT)"


COLLABORATIONS_CURRENT = COLLAB + "SELECT * FROM collab"

SURVEYS_CURRENT = COLLAB + "SELECT * FROM surveys_cur"

PLAN_ITEMS_CURRENT = COLLAB + "SELECT * FROM items_cur"

FIRST_COMPLETED_SURVEY = COLLAB + "SELECT * FROM firsts"

COLLABORATIONS_WEEKLY = _collab_plus(
    f"w AS (SELECT {week_end('created_at')} AS week_end FROM collab)",
    "counts AS (SELECT week_end, count(*) AS created FROM w GROUP BY week_end)",
    """weeks AS (SELECT unnest(generate_series((SELECT min(week_end) FROM w)::TIMESTAMP,
                                           (SELECT max(week_end) FROM w)::TIMESTAMP, INTERVAL 7 DAY))::DATE
                                           AS week_end)""",
) + """SELECT week_end, isoyear(week_end)::INT AS iso_year, week(week_end)::INT AS iso_week,
  coalesce(created, 0)::BIGINT AS created FROM weeks LEFT JOIN counts USING (week_end)"""

SURVEYS_COMPLETED_WEEKLY = _collab_plus(
    f"""w AS (SELECT survey_type, {week_end('coalesce(completed_at, changed_at)')} AS week_end
         FROM surveys_cur WHERE status = 'CLOSED')""",
    "counts AS (SELECT survey_type, week_end, count(*) AS completed FROM w GROUP BY ALL)",
    """weeks AS (SELECT survey_type, unnest(generate_series(min(week_end)::TIMESTAMP, max(week_end)::TIMESTAMP,
                                                        INTERVAL 7 DAY))::DATE AS week_end
             FROM w GROUP BY survey_type)""",
) + """SELECT survey_type, week_end, isoyear(week_end)::INT AS iso_year, week(week_end)::INT AS iso_week,
  coalesce(completed, 0)::BIGINT AS completed FROM weeks LEFT JOIN counts USING (survey_type, week_end)"""

ASSESSMENT_EDGES = "[0, 1/6, 0.5, 1, 2, 4, 12, 24, 48, 72, 96, 120, 144, 168, 336, 504, 730, 1460, 2190, 2920, 4380, 8760, 13140]"
OTHER_EDGES = ("[0, 24, 168, 336, 504, 730, 1460, 1825, 2190, 2920, 3285, 3650, 4015, 4380, 4745, 5110, 5475, "
               "5840, 6570, 7300, 8030, 8760, 17520]")

DURATION_CTES = (
    """durations AS (
  SELECT 'assessment' AS milestone, sector, (epoch_us(first_at) - epoch_us(created_at)) / 3600e6 AS hours
  FROM firsts WHERE survey_type = 'NEEDS_ASSESSMENT'
  UNION ALL SELECT 'evaluation', sector, (epoch_us(first_at) - epoch_us(created_at)) / 3600e6
  FROM firsts WHERE survey_type = 'EVALUATION'
  UNION ALL SELECT 'completion', sector, (epoch_us(completed_at) - epoch_us(created_at)) / 3600e6
  FROM collab WHERE status = 'COMPLETED' AND completed_at IS NOT NULL)""",
    """seg AS (
  SELECT milestone, 'ALL' AS segment, hours FROM durations
  UNION ALL SELECT milestone, sector, hours FROM durations WHERE sector IN ('STATE', 'MUNICIPAL', 'PRIVATE'))""",
    f"""edges AS (
  SELECT 'assessment' AS milestone, {ASSESSMENT_EDGES}::DOUBLE[] AS e
  UNION ALL SELECT 'evaluation', {OTHER_EDGES}::DOUBLE[]
  UNION ALL SELECT 'completion', {OTHER_EDGES}::DOUBLE[])""",
    """grid AS (
  SELECT milestone, bin, e[bin + 1] AS lower_hours, e[bin + 2] AS upper_hours
  FROM (SELECT milestone, e, unnest(range(0, 22)) AS bin FROM edges))""",
)

# Brute force: each duration is matched against every bin of its milestone.
TIME_TO_EVENT_HISTOGRAM = _collab_plus(*DURATION_CTES) + """SELECT g.milestone, s.segment, g.bin::INT AS bin,
  g.lower_hours, g.upper_hours, count(x.hours)::BIGINT AS n
FROM grid g CROSS JOIN (SELECT unnest(['ALL', 'STATE', 'MUNICIPAL', 'PRIVATE']) AS segment) s
LEFT JOIN seg x ON x.milestone = g.milestone AND x.segment = s.segment
               AND x.hours > g.lower_hours AND x.hours <= g.upper_hours
GROUP BY ALL"""

TIME_TO_EVENT_SUMMARY = _collab_plus(*DURATION_CTES) + """, stats AS (
  SELECT milestone, segment, count(*) AS n, avg(hours) AS mean_h, median(hours) AS median_h
  FROM seg GROUP BY ALL)
SELECT milestone, segment, n::BIGINT AS n, mean_h / 24 AS mean_days, median_h / 24 AS median_days,
  coalesce((SELECT min(bin) FROM grid g WHERE g.milestone = s.milestone
            AND s.mean_h > g.lower_hours AND s.mean_h <= g.upper_hours), -1)::INT AS mean_bin,
  coalesce((SELECT min(bin) FROM grid g WHERE g.milestone = s.milestone
            AND s.median_h > g.lower_hours AND s.median_h <= g.upper_hours), -1)::INT AS median_bin
FROM stats s"""

COLLABORATIONS_PER_CASE = _collab_plus(
    """active AS (
  SELECT case_id, CASE WHEN headcount <= 20 THEN 'small' WHEN headcount <= 100 THEN 'medium' ELSE 'large' END
         AS size_class
  FROM collab WHERE status = 'ACTIVE' AND headcount IS NOT NULL)""",
    "per_case AS (SELECT size_class, case_id, count(*) AS k FROM active GROUP BY ALL)",
    "per_k AS (SELECT size_class, k, count(*) AS cases FROM per_case GROUP BY ALL)",
    "cls AS (SELECT size_class, max(k) AS mk, sum(cases) AS tot FROM per_k GROUP BY size_class)",
    "kgrid AS (SELECT size_class, unnest(range(1, mk + 1)) AS k, tot FROM cls)",
) + """SELECT g.size_class, g.k::BIGINT AS k, coalesce(p.cases, 0)::BIGINT AS cases,
  coalesce(p.cases, 0) / g.tot AS share
FROM kgrid g LEFT JOIN per_k p ON p.size_class = g.size_class AND p.k = g.k"""

COLLABORATION_FUNNEL = _collab_plus(
    """stages AS (
  SELECT status AS cs, 'total' AS stage, collaboration_id FROM collab
  UNION ALL SELECT collaboration_status, 'assessment', collaboration_id FROM surveys_cur
  WHERE status = 'CLOSED' AND survey_type = 'NEEDS_ASSESSMENT'
  UNION ALL SELECT collaboration_status, 'plan', collaboration_id FROM items_cur
  UNION ALL SELECT collaboration_status, 'evaluation', collaboration_id FROM surveys_cur
  WHERE status = 'CLOSED' AND survey_type = 'EVALUATION')""",
    """counts AS (SELECT cs AS status, stage, count(DISTINCT collaboration_id) AS value FROM stages
           WHERE cs IS NOT NULL GROUP BY ALL)""",
) + """SELECT s.status, g.stage, coalesce(c.value, 0)::BIGINT AS value,
  coalesce(c.value, 0) / nullif(coalesce(t.value, 0), 0)::DOUBLE AS share
FROM (VALUES ('ACTIVE'), ('COMPLETED'), ('CANCELLED')) s(status)
CROSS JOIN (VALUES ('total'), ('assessment'), ('plan'), ('evaluation')) g(stage)
LEFT JOIN counts c ON c.status = s.status AND c.stage = g.stage
LEFT JOIN counts t ON t.status = s.status AND t.stage = 'total'"""

PLAN_TOPIC_STATUS_MATRIX = COLLAB + f"""SELECT t.topic, s.status, count(i.item_id)::BIGINT AS items
FROM plan_topics t CROSS JOIN (VALUES ('PLANNED'), ('ONGOING'), ('COMPLETED'), ('CANCELLED')) s(status)
LEFT JOIN items_cur i ON {TRIM.format('i.topic')} = t.topic AND i.status = s.status
GROUP BY ALL"""

HEADLINE_COUNTS = COLLAB + """SELECT 'collaborations' AS metric, (SELECT count(*) FROM collab)::BIGINT AS value
UNION ALL SELECT 'closed_assessments', (SELECT count(*) FROM surveys_cur
  WHERE status = 'CLOSED' AND survey_type = 'NEEDS_ASSESSMENT')::BIGINT
UNION ALL SELECT 'closed_evaluations', (SELECT count(*) FROM surveys_cur
  WHERE status = 'CLOSED' AND survey_type = 'EVALUATION')::BIGINT
UNION ALL SELECT 'completed_with_time', (SELECT count(*) FROM collab
  WHERE status = 'COMPLETED' AND completed_at IS NOT NULL)::BIGINT
UNION ALL SELECT 'plans', (SELECT count(DISTINCT plan_id) FROM items_cur)::BIGINT
UNION ALL SELECT 'plans_active_or_completed', (SELECT count(DISTINCT plan_id) FROM items_cur
  WHERE collaboration_status IN ('ACTIVE', 'COMPLETED'))::BIGINT"""

GEO_ROLLUP = COLLAB + """, counts AS (SELECT municipality_code, count(*) AS n FROM collab GROUP BY municipality_code),
m AS (SELECT m.municipality_code, m.municipality_name, m.county_code, m.region, coalesce(n, 0) AS collaborations
      FROM municipalities m LEFT JOIN counts USING (municipality_code))
SELECT municipality_code, municipality_name, county_code, region, collaborations::BIGINT AS collaborations,
  (sum(collaborations) OVER (PARTITION BY region))::BIGINT AS region_total,
  (sum(collaborations) OVER (PARTITION BY county_code))::BIGINT AS county_total
FROM m"""

PLAN_REPORT = COLLAB + f""", kept AS (SELECT * FROM items_cur WHERE collaboration_status IN ('ACTIVE', 'COMPLETED'))
SELECT 'plans' AS section, NULL::VARCHAR AS topic, NULL::VARCHAR AS status, NULL::BIGINT AS position,
  (SELECT count(DISTINCT plan_id) FROM kept)::BIGINT AS value
UNION ALL
SELECT 'items', t.topic, s.status, t.position, count(k.item_id)::BIGINT
FROM plan_topics t CROSS JOIN (VALUES ('PLANNED'), ('ONGOING'), ('COMPLETED'), ('CANCELLED')) s(status)
LEFT JOIN kept k ON {TRIM.format('k.topic')} = t.topic AND k.status = s.status
GROUP BY t.topic, s.status, t.position"""

ORACLES: dict[str, str] = {
    "collaborations_current": COLLABORATIONS_CURRENT,
    "surveys_current": SURVEYS_CURRENT,
    "plan_items_current": PLAN_ITEMS_CURRENT,
    "first_completed_survey": FIRST_COMPLETED_SURVEY,
    "collaborations_weekly": COLLABORATIONS_WEEKLY,
    "surveys_completed_weekly": SURVEYS_COMPLETED_WEEKLY,
    "time_to_event_histogram": TIME_TO_EVENT_HISTOGRAM,
    "time_to_event_summary": TIME_TO_EVENT_SUMMARY,
    "collaborations_per_case": COLLABORATIONS_PER_CASE,
    "collaboration_funnel": COLLABORATION_FUNNEL,
    "plan_topic_status_matrix": PLAN_TOPIC_STATUS_MATRIX,
    "headline_counts": HEADLINE_COUNTS,
    "geo_rollup": GEO_ROLLUP,
    "plan_report": PLAN_REPORT,
}
