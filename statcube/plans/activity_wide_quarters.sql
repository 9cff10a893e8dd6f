-- Reference SQL (DuckDB dialect) over the landed tables: activity series in wide form,
-- a map from every quarter seen to the current value.
WITH cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM activity_obs) WHERE rn = 1),
best AS (
  SELECT * FROM (
    SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter, v,
      row_number() OVER (PARTITION BY measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rk
    FROM cur WHERE quarter IS NOT NULL) WHERE rk = 1),
series AS (SELECT DISTINCT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest FROM best),
quarters AS (SELECT DISTINCT CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM activity_obs WHERE CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END IS NOT NULL),
grid AS (SELECT s.*, q.quarter, b.v FROM series s CROSS JOIN quarters q
         LEFT JOIN best b USING (measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter))
SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, map(list(quarter ORDER BY quarter), list(v ORDER BY quarter)) AS "values"
FROM grid GROUP BY ALL
