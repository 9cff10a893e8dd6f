-- Reference SQL (DuckDB dialect) over the landed tables: current approvals observations
-- with every dimension decoded.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM approval_obs) WHERE rn = 1),
labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT c.dataflow, c.measure, c.sector, c.work_type, c.building_type, c.region_type, c.region, c.time_period,
       l1.label AS measure_label, l2.label AS sector_label, l3.label AS work_type_label,
       l4.label AS building_type_label, l5.label AS region_type_label, l6.label AS region_label,
       c.v AS obs_value,
       CASE WHEN regexp_matches(c.time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN last_day(make_date(CAST(substr(c.time_period, 1, 4) AS INTEGER), CAST(substr(c.time_period, 6, 2) AS INTEGER), 1)) END AS month_end
FROM cur c
LEFT JOIN labels l1 ON l1.dimension = 'MEASURE' AND l1.code = c.measure
LEFT JOIN labels l2 ON l2.dimension = 'SECTOR' AND l2.code = c.sector
LEFT JOIN labels l3 ON l3.dimension = 'WORK_TYPE' AND l3.code = c.work_type
LEFT JOIN labels l4 ON l4.dimension = 'BUILDING_TYPE' AND l4.code = c.building_type
LEFT JOIN labels l5 ON l5.dimension = 'REGION_TYPE' AND l5.code = c.region_type
LEFT JOIN labels l6 ON l6.dimension = 'REGION' AND l6.code = c.region
