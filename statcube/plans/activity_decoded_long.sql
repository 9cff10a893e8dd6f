-- Reference SQL (DuckDB dialect) over the landed tables: current activity observations
-- with every dimension decoded.
WITH cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM activity_obs) WHERE rn = 1),
labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT c.measure, c.region, c.price_adj, c.bld_work_type, c.sector_own, c.type_bldg, c.tsest, c.time_period,
  l1.label AS measure_label, l2.label AS region_label, l3.label AS price_adj_label,
  l4.label AS bld_work_type_label, l5.label AS sector_own_label, l6.label AS type_bldg_label,
  l7.label AS tsest_label, c.v AS obs_value, c.quarter,
  CASE WHEN regexp_matches(c.time_period, '^[0-9]{4}-Q[1-4]$') THEN last_day(make_date(CAST(substr(c.time_period, 1, 4) AS INTEGER), CAST(substr(c.time_period, 7, 1) AS INTEGER) * 3, 1)) END AS quarter_end
FROM cur c
LEFT JOIN labels l1 ON l1.dimension = 'MEASURE' AND l1.code = c.measure
LEFT JOIN labels l2 ON l2.dimension = 'REGION' AND l2.code = c.region
LEFT JOIN labels l3 ON l3.dimension = 'PRICE_ADJ' AND l3.code = c.price_adj
LEFT JOIN labels l4 ON l4.dimension = 'BLD_WORK_TYPE' AND l4.code = c.bld_work_type
LEFT JOIN labels l5 ON l5.dimension = 'SECTOR_OWN' AND l5.code = c.sector_own
LEFT JOIN labels l6 ON l6.dimension = 'TYPE_BLDG' AND l6.code = c.type_bldg
LEFT JOIN labels l7 ON l7.dimension = 'TSEST' AND l7.code = c.tsest
