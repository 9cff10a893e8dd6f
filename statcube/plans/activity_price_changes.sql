-- Reference SQL (DuckDB dialect) over the landed tables: yearly growth of building activity, split into price and volume.
WITH cur AS (
  SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period,
         CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v
  FROM activity_obs WHERE measure IN ('M1', 'M2', 'M3', 'M4', 'M5')
  QUALIFY row_number() OVER (PARTITION BY measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
    ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) = 1),
cells AS (
  SELECT measure, region, bld_work_type, sector_own, type_bldg, tsest, replace(time_period, '-', '') AS quarter,
         max(v) FILTER (price_adj = 'CUR') AS current_value, max(v) FILTER (price_adj = 'CVM') AS volume_value
  FROM cur GROUP BY ALL),
indexed AS MATERIALIZED (
  SELECT *, CASE WHEN volume_value <> 0 THEN 100 * current_value / volume_value END AS price_index
  FROM cells WHERE coalesce(current_value, volume_value) IS NOT NULL)
SELECT n.*, CASE WHEN o.current_value <> 0 THEN n.current_value / o.current_value - 1 END AS value_change,
       CASE WHEN o.volume_value <> 0 THEN n.volume_value / o.volume_value - 1 END AS volume_change,
       CASE WHEN o.price_index <> 0 THEN n.price_index / o.price_index - 1 END AS price_change
FROM indexed n LEFT JOIN indexed o ON o.measure = n.measure AND o.region = n.region AND o.bld_work_type = n.bld_work_type
  AND o.sector_own = n.sector_own AND o.type_bldg = n.type_bldg AND o.tsest = n.tsest
  AND o.quarter = CAST(CAST(left(n.quarter, 4) AS INTEGER) - 1 AS VARCHAR) || right(n.quarter, 2)
