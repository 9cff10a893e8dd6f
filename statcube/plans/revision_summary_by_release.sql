-- Reference SQL (DuckDB dialect) over the landed tables: per approvals release,
-- how many observations it carried and how it revised earlier releases.
WITH base AS (SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v FROM approval_obs),
per_release AS (
  SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, prepared_at, v AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period, prepared_at
                                 ORDER BY landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rk
    FROM base) WHERE rk = 1),
stepped AS (
  SELECT dataflow, prepared_at, value,
         lag(value) OVER w AS previous, row_number() OVER w > 1 AS has_previous
  FROM per_release
  WINDOW w AS (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period ORDER BY prepared_at))
SELECT dataflow, prepared_at, count(*) AS n_observations,
       count(*) FILTER (WHERE has_previous) AS n_repeated,
       count(*) FILTER (WHERE has_previous AND value IS DISTINCT FROM previous) AS n_revised,
       avg(abs(value - previous)) AS mean_abs_revision
FROM stepped GROUP BY ALL
