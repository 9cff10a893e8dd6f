-- Reference SQL (DuckDB dialect) over the landed tables: small areas ranked within their
-- state by 12-month dwelling units, with the change from a year before.
WITH sums AS (
WITH slice AS (SELECT * FROM approval_obs WHERE region_type = 'SA2'),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1),
cells AS (
  SELECT region, work_type, sector, building_type, time_period AS month,
         max(CASE WHEN measure = '1' THEN v END) AS dwelling_units,
         max(CASE WHEN measure = '2' THEN v END) AS jobs_value,
         max(CASE WHEN measure = '3' THEN v END) AS jobs_count
  FROM cur GROUP BY ALL),
series AS (SELECT DISTINCT region, work_type, sector, building_type FROM slice),
months AS (SELECT DISTINCT time_period AS month FROM slice),
grid AS (SELECT s.*, m.month, c.dwelling_units, c.jobs_value, c.jobs_count
         FROM series s CROSS JOIN months m LEFT JOIN cells c USING (region, work_type, sector, building_type, month)),
labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT g.region, g.work_type, g.sector, g.building_type, g.month, l.label AS region_label,
  g.dwelling_units, g.jobs_value, g.jobs_count,
  CASE WHEN count(g.dwelling_units) OVER w = 12 THEN sum(g.dwelling_units) OVER w END AS year_end_dwelling_units,
  CASE WHEN count(g.jobs_value) OVER w = 12 THEN sum(g.jobs_value) OVER w END AS year_end_jobs_value,
  last_day(make_date(CAST(substr(g.month, 1, 4) AS INTEGER), CAST(substr(g.month, 6, 2) AS INTEGER), 1)) AS month_end
FROM grid g LEFT JOIN labels l ON l.dimension = 'REGION' AND l.code = g.region
WINDOW w AS (PARTITION BY g.region, g.work_type, g.sector, g.building_type ORDER BY g.month
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
totals AS (SELECT * FROM sums WHERE work_type = 'TOT' AND sector = '9' AND building_type = 'TOT' AND year_end_dwelling_units IS NOT NULL)
SELECT t.region, t.month, substr(t.region, 1, 1) AS state, t.region_label, t.year_end_dwelling_units,
       b.year_end_dwelling_units AS year_ago,
       CASE WHEN b.year_end_dwelling_units <> 0
            THEN (t.year_end_dwelling_units - b.year_end_dwelling_units) / b.year_end_dwelling_units END AS growth,
       CAST(rank() OVER (PARTITION BY substr(t.region, 1, 1), t.month
                         ORDER BY round(t.year_end_dwelling_units, 3) DESC) AS INTEGER) AS rank_in_state
FROM totals t LEFT JOIN totals b
  ON b.region = t.region AND b.month_end = last_day(t.month_end - INTERVAL 1 YEAR)
