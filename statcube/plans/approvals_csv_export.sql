-- Reference SQL (DuckDB dialect) over the landed tables: the monthly approvals table
-- rendered as CSV text (shortest decimals, ISO dates), as read back.
SELECT region, region_type, work_type, sector, building_type, month, state, CAST(dwelling_units AS VARCHAR) AS dwelling_units, CAST(jobs_value AS VARCHAR) AS jobs_value, CAST(year_end_dwelling_units AS VARCHAR) AS year_end_dwelling_units, CAST(year_end_jobs_value AS VARCHAR) AS year_end_jobs_value, strftime(month_end, '%Y-%m-%d') AS month_end
FROM (
WITH slice AS (
  SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period,
         CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
         prepared_at, landed_at, message_id
  FROM approval_obs
  WHERE building_type IN ('TOT','150','130','134','133','132','131','120','122','121','110')
    AND region_type IN ('AUS','STE')
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
      ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1
),
cells AS (
  SELECT region, region_type, work_type, sector, building_type, time_period AS month,
         max(CASE WHEN measure = '1' THEN v END) AS dwelling_units,
         max(CASE WHEN measure = '2' THEN v END) AS jobs_value,
         max(CASE WHEN measure = '3' THEN v END) AS jobs_count
  FROM cur GROUP BY ALL
),
series AS (SELECT DISTINCT region, region_type, work_type, sector, building_type FROM slice),
months AS (SELECT DISTINCT time_period AS month FROM slice),
grid AS (
  SELECT s.*, m.month, c.dwelling_units, c.jobs_value, c.jobs_count
  FROM series s CROSS JOIN months m
  LEFT JOIN cells c USING (region, region_type, work_type, sector, building_type, month)
),
labels AS (
  SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists GROUP BY ALL
),
summed AS (
  SELECT *,
    CASE WHEN count(dwelling_units) OVER w = 12 THEN sum(dwelling_units) OVER w END AS year_end_dwelling_units,
    CASE WHEN count(jobs_value) OVER w = 12 THEN sum(jobs_value) OVER w END AS year_end_jobs_value
  FROM grid
  WINDOW w AS (PARTITION BY region_type, region, work_type, sector, building_type ORDER BY month
               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT g.region, g.region_type, g.work_type, g.sector, g.building_type, g.month,
       l1.label AS state, l2.label AS region_type_label, l3.label AS work_type_label,
       l4.label AS sector_label, l5.label AS building_type_label,
       g.dwelling_units, g.jobs_value, g.jobs_count, g.year_end_dwelling_units, g.year_end_jobs_value,
       last_day(strptime(g.month, '%Y-%m')::DATE) AS month_end
FROM summed g
LEFT JOIN labels l1 ON l1.dimension = 'REGION' AND l1.code = g.region
LEFT JOIN labels l2 ON l2.dimension = 'REGION_TYPE' AND l2.code = g.region_type
LEFT JOIN labels l3 ON l3.dimension = 'WORK_TYPE' AND l3.code = g.work_type
LEFT JOIN labels l4 ON l4.dimension = 'SECTOR' AND l4.code = g.sector
LEFT JOIN labels l5 ON l5.dimension = 'BUILDING_TYPE' AND l5.code = g.building_type
)
