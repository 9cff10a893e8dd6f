-- Reference SQL (DuckDB dialect) over the landed tables: the three approvals measures
-- side by side per series and month, without densifying.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM approval_obs) WHERE rn = 1)
SELECT dataflow, sector, work_type, building_type, region_type, region, time_period,
       max(CASE WHEN measure = '1' THEN v END) AS dwelling_units,
       max(CASE WHEN measure = '2' THEN v END) AS jobs_value,
       max(CASE WHEN measure = '3' THEN v END) AS jobs_count
FROM cur WHERE measure IN ('1', '2', '3') GROUP BY ALL
