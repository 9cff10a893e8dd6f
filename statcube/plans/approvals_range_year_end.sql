-- Reference SQL (DuckDB dialect) over the landed tables: calendar-exact 12-month
-- approvals sums of the national and state slice.
WITH slice AS (SELECT * FROM approval_obs WHERE building_type IN ('TOT','150','130','134','133','132','131','120','122','121','110') AND region_type IN ('AUS','STE')),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1),
cells AS (
  SELECT region, region_type, work_type, sector, building_type, time_period AS month,
         max(CASE WHEN measure = '1' THEN v END) AS dwelling_units,
         max(CASE WHEN measure = '2' THEN v END) AS jobs_value
  FROM cur GROUP BY ALL),
indexed AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS mi FROM cells)
SELECT region, region_type, work_type, sector, building_type, month, dwelling_units, jobs_value,
  CASE WHEN count(dwelling_units) OVER w = 12 THEN sum(dwelling_units) OVER w END AS year_end_dwelling_units,
  CASE WHEN count(jobs_value) OVER w = 12 THEN sum(jobs_value) OVER w END AS year_end_jobs_value
FROM indexed
WINDOW w AS (PARTITION BY region_type, region, work_type, sector, building_type ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
