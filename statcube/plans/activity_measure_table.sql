-- Reference SQL (DuckDB dialect) over the landed tables: activity measures side by side
-- per series and quarter, without sums or densifying.
WITH cur AS (
  SELECT * EXCLUDE (rn), CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM activity_obs) WHERE rn = 1)
SELECT region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter,
         max(CASE WHEN measure = 'M1' THEN v END) AS m1,
         max(CASE WHEN measure = 'M2' THEN v END) AS m2,
         max(CASE WHEN measure = 'M3' THEN v END) AS m3,
         max(CASE WHEN measure = 'M4' THEN v END) AS m4,
         max(CASE WHEN measure = 'M5' THEN v END) AS m5,
         max(CASE WHEN measure = 'M6' THEN v END) AS m6,
         max(CASE WHEN measure = 'M7' THEN v END) AS m7,
         max(CASE WHEN measure = 'M8' THEN v END) AS m8
FROM cur GROUP BY ALL
