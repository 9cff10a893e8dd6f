-- Reference SQL (DuckDB dialect) over the landed tables: national and state approvals
-- series in wide form, a map from every month of the joined history.
WITH slice AS (SELECT * FROM approval_obs WHERE region_type IN ('AUS','STE')),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1),
best AS (
  SELECT * FROM (
    SELECT measure, sector, work_type, building_type, region_type, region, time_period AS month, v,
      row_number() OVER (PARTITION BY measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rk
    FROM cur) WHERE rk = 1),
series AS (SELECT DISTINCT measure, sector, work_type, building_type, region_type, region FROM cur),
months AS (SELECT DISTINCT time_period AS month FROM slice),
grid AS (
  SELECT s.*, m.month, b.v
  FROM series s CROSS JOIN months m
  LEFT JOIN best b ON b.measure = s.measure AND b.sector = s.sector AND b.work_type = s.work_type
    AND b.building_type = s.building_type AND b.region_type = s.region_type AND b.region = s.region
    AND b.month = m.month)
SELECT measure, sector, work_type, building_type, region_type, region, map(list(month ORDER BY month), list(v ORDER BY month)) AS "values"
FROM grid GROUP BY ALL
