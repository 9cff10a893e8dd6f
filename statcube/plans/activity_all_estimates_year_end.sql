-- Reference SQL (DuckDB dialect) over the landed tables: four-quarter activity sums
-- for every price basis and estimate type.
WITH cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM activity_obs) WHERE rn = 1),
cells AS (
  SELECT region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter,
         max(CASE WHEN measure = 'M1' THEN v END) AS m1,
         max(CASE WHEN measure = 'M2' THEN v END) AS m2,
         max(CASE WHEN measure = 'M3' THEN v END) AS m3,
         max(CASE WHEN measure = 'M4' THEN v END) AS m4,
         max(CASE WHEN measure = 'M5' THEN v END) AS m5,
         max(CASE WHEN measure = 'M6' THEN v END) AS m6,
         max(CASE WHEN measure = 'M7' THEN v END) AS m7,
         max(CASE WHEN measure = 'M8' THEN v END) AS m8
  FROM cur GROUP BY ALL),
series AS (SELECT DISTINCT region, price_adj, bld_work_type, sector_own, type_bldg, tsest FROM activity_obs),
quarters AS (SELECT DISTINCT CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM activity_obs WHERE CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END IS NOT NULL),
grid AS (SELECT s.*, q.quarter, c.m1, c.m2, c.m3, c.m4, c.m5, c.m6, c.m7, c.m8
         FROM series s CROSS JOIN quarters q LEFT JOIN cells c USING (region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter))
SELECT region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter, m1, m2, m3, m4, m5, m6, m7, m8,
  CASE WHEN count(m1) OVER w = 4 THEN sum(m1) OVER w END AS ye_m1,
  CASE WHEN count(m2) OVER w = 4 THEN sum(m2) OVER w END AS ye_m2,
  CASE WHEN count(m3) OVER w = 4 THEN sum(m3) OVER w END AS ye_m3,
  CASE WHEN count(m4) OVER w = 4 THEN sum(m4) OVER w END AS ye_m4,
  CASE WHEN count(m5) OVER w = 4 THEN sum(m5) OVER w END AS ye_m5,
  CASE WHEN count(m6) OVER w = 4 THEN sum(m6) OVER w END AS ye_m6,
  CASE WHEN count(m7) OVER w = 4 THEN sum(m7) OVER w END AS ye_m7,
  CASE WHEN count(m8) OVER w = 4 THEN sum(m8) OVER w END AS ye_m8
FROM grid WINDOW w AS (PARTITION BY region, price_adj, bld_work_type, sector_own, type_bldg, tsest ORDER BY quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
