-- Reference SQL (DuckDB dialect) over the landed tables: 12-month sums within each
-- vintage, over every approvals series.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM approval_obs) WHERE rn = 1),
series AS (SELECT DISTINCT dataflow, measure, sector, work_type, building_type, region_type, region FROM approval_obs),
months AS (SELECT DISTINCT dataflow, time_period AS month FROM approval_obs),
grid AS (
  SELECT s.*, m.month, c.v AS value
  FROM series s JOIN months m USING (dataflow)
  LEFT JOIN cur c ON c.dataflow = s.dataflow AND c.measure = s.measure AND c.sector = s.sector
    AND c.work_type = s.work_type AND c.building_type = s.building_type AND c.region_type = s.region_type
    AND c.region = s.region AND c.time_period = m.month)
SELECT dataflow, measure, sector, work_type, building_type, region_type, region, month, value,
  CASE WHEN count(value) OVER w = 12 THEN sum(value) OVER w END AS year_end_value
FROM grid
WINDOW w AS (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
