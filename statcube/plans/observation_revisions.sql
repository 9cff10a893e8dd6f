-- Reference SQL (DuckDB dialect) over the landed tables: how approvals observations
-- changed between their first and latest release.
WITH base AS (SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v FROM approval_obs),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period ORDER BY prepared_at ASC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS r_first,
    row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS r_last
  FROM base),
per_key AS (
  SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, count(DISTINCT prepared_at) AS n_releases,
         max(CASE WHEN r_first = 1 THEN v END) AS first_value,
         max(CASE WHEN r_last = 1 THEN v END) AS latest_value
  FROM ranked GROUP BY ALL)
SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, n_releases, first_value, latest_value, latest_value - first_value AS revision
FROM per_key WHERE n_releases >= 2
