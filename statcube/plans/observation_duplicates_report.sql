-- Reference SQL (DuckDB dialect) over the landed tables: approvals observation keys
-- that arrive more than once: repeats, revisions and conflicts.
WITH base AS (SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v FROM approval_obs),
per_release AS (
  SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, prepared_at,
         count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS nv
  FROM base GROUP BY ALL),
conflicts AS (SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, max(nv) AS max_nv FROM per_release GROUP BY ALL),
per_key AS (
  SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, count(*) AS n_rows, count(DISTINCT prepared_at) AS n_releases,
         count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM base GROUP BY ALL HAVING count(*) > 1)
SELECT k.dataflow, k.measure, k.sector, k.work_type, k.building_type, k.region_type, k.region, k.time_period, k.n_rows, k.n_releases, CAST(k.n_values AS BIGINT) AS n_values,
       CASE WHEN c.max_nv >= 2 THEN 'conflict' WHEN k.n_releases > 1 THEN 'revision' ELSE 'repeat' END AS kind
FROM per_key k JOIN conflicts c USING (dataflow, measure, sector, work_type, building_type, region_type, region, time_period)
