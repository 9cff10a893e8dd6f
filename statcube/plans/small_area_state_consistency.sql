-- Reference SQL (DuckDB dialect) over the landed tables: each state series
-- against the sum of its small areas, per month.
WITH cur AS (
  SELECT * FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM approval_obs WHERE region_type IN ('STE', 'SA2')) WHERE rn = 1),
states AS (
  SELECT dataflow, measure, sector, work_type, building_type, region AS state, time_period AS month, v AS state_value
  FROM cur WHERE region_type = 'STE'),
areas AS (
  SELECT dataflow, measure, sector, work_type, building_type, substr(region, 1, 1) AS state, time_period AS month,
         sum(v) AS sa2_sum, count(v) AS n_areas
  FROM cur WHERE region_type = 'SA2' GROUP BY ALL)
SELECT coalesce(s.dataflow, a.dataflow) AS dataflow, coalesce(s.measure, a.measure) AS measure,
       coalesce(s.sector, a.sector) AS sector, coalesce(s.work_type, a.work_type) AS work_type,
       coalesce(s.building_type, a.building_type) AS building_type, coalesce(s.state, a.state) AS state,
       coalesce(s.month, a.month) AS month, s.state_value, a.sa2_sum, coalesce(a.n_areas, 0) AS n_areas,
       s.state_value - a.sa2_sum AS difference
FROM states s FULL OUTER JOIN areas a
  ON s.dataflow = a.dataflow AND s.measure = a.measure AND s.sector = a.sector AND s.work_type = a.work_type
 AND s.building_type = a.building_type AND s.state = a.state AND s.month = a.month
