-- Reference SQL (DuckDB dialect) over the landed tables: original, seasonally adjusted
-- and trend activity estimates side by side.
WITH cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM activity_obs) WHERE rn = 1)
SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, quarter,
       max(CASE WHEN tsest = '10' THEN v END) AS original,
       max(CASE WHEN tsest = '20' THEN v END) AS seasonally_adjusted,
       max(CASE WHEN tsest = '30' THEN v END) AS trend
FROM cur GROUP BY ALL
