-- Reference SQL (DuckDB dialect) over the landed tables: approvals observations as known
-- at the cutoff 2023-12-31 23:59:59 UTC.
WITH known AS (SELECT * FROM approval_obs WHERE landed_at <= TIMESTAMPTZ '2023-12-31 23:59:59+00'),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM known) WHERE rn = 1)
SELECT dataflow, measure, sector, work_type, building_type, region_type, region, time_period, v AS obs_value, prepared_at, landed_at FROM cur
