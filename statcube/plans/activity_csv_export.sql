-- Reference SQL (DuckDB dialect) over the landed tables: the quarterly activity table
-- rendered as CSV text (shortest decimals, ISO dates), as read back.
SELECT region, bld_work_type, sector_own, type_bldg, quarter, state, CAST(m1 AS VARCHAR) AS m1, CAST(m2 AS VARCHAR) AS m2, CAST(m3 AS VARCHAR) AS m3, CAST(m4 AS VARCHAR) AS m4, CAST(m5 AS VARCHAR) AS m5, CAST(m6 AS VARCHAR) AS m6, CAST(m7 AS VARCHAR) AS m7, CAST(m8 AS VARCHAR) AS m8, CAST(ye_m1 AS VARCHAR) AS ye_m1, CAST(ye_m2 AS VARCHAR) AS ye_m2, CAST(ye_m3 AS VARCHAR) AS ye_m3, CAST(ye_m4 AS VARCHAR) AS ye_m4, CAST(ye_m5 AS VARCHAR) AS ye_m5, CAST(ye_m6 AS VARCHAR) AS ye_m6, CAST(ye_m7 AS VARCHAR) AS ye_m7, CAST(ye_m8 AS VARCHAR) AS ye_m8, strftime(quarter_end, '%Y-%m-%d') AS quarter_end
FROM (
WITH slice AS (SELECT * FROM activity_obs WHERE price_adj = 'CUR' AND tsest = '10'),
cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1),
cells AS (
  SELECT region, bld_work_type, sector_own, type_bldg, quarter,
         max(CASE WHEN measure = 'M1' THEN v END) AS m1,
         max(CASE WHEN measure = 'M2' THEN v END) AS m2,
         max(CASE WHEN measure = 'M3' THEN v END) AS m3,
         max(CASE WHEN measure = 'M4' THEN v END) AS m4,
         max(CASE WHEN measure = 'M5' THEN v END) AS m5,
         max(CASE WHEN measure = 'M6' THEN v END) AS m6,
         max(CASE WHEN measure = 'M7' THEN v END) AS m7,
         max(CASE WHEN measure = 'M8' THEN v END) AS m8
  FROM cur GROUP BY ALL),
series AS (SELECT DISTINCT region, bld_work_type, sector_own, type_bldg FROM slice),
quarters AS (SELECT DISTINCT CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM slice WHERE CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END IS NOT NULL),
grid AS (SELECT s.*, q.quarter, c.m1, c.m2, c.m3, c.m4, c.m5, c.m6, c.m7, c.m8
         FROM series s CROSS JOIN quarters q LEFT JOIN cells c USING (region, bld_work_type, sector_own, type_bldg, quarter)),
labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
summed AS (
  SELECT *,
  CASE WHEN count(m1) OVER w = 4 THEN sum(m1) OVER w END AS ye_m1,
  CASE WHEN count(m2) OVER w = 4 THEN sum(m2) OVER w END AS ye_m2,
  CASE WHEN count(m3) OVER w = 4 THEN sum(m3) OVER w END AS ye_m3,
  CASE WHEN count(m4) OVER w = 4 THEN sum(m4) OVER w END AS ye_m4,
  CASE WHEN count(m5) OVER w = 4 THEN sum(m5) OVER w END AS ye_m5,
  CASE WHEN count(m6) OVER w = 4 THEN sum(m6) OVER w END AS ye_m6,
  CASE WHEN count(m7) OVER w = 4 THEN sum(m7) OVER w END AS ye_m7,
  CASE WHEN count(m8) OVER w = 4 THEN sum(m8) OVER w END AS ye_m8
  FROM grid WINDOW w AS (PARTITION BY region, bld_work_type, sector_own, type_bldg ORDER BY quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT g.region, g.bld_work_type, g.sector_own, g.type_bldg, g.quarter, l1.label AS state,
  l2.label AS type_bldg_label, g.m1, g.m2, g.m3, g.m4, g.m5, g.m6, g.m7, g.m8, g.ye_m1, g.ye_m2, g.ye_m3, g.ye_m4, g.ye_m5, g.ye_m6, g.ye_m7, g.ye_m8,
  last_day(make_date(CAST(substr(g.quarter, 1, 4) AS INTEGER), CAST(substr(g.quarter, 6, 1) AS INTEGER) * 3, 1)) AS quarter_end
FROM summed g
LEFT JOIN labels l1 ON l1.dimension = 'REGION' AND l1.code = g.region
LEFT JOIN labels l2 ON l2.dimension = 'TYPE_BLDG' AND l2.code = g.type_bldg
)
