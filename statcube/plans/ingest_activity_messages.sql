-- Reference SQL (DuckDB dialect) over the landed tables: distinct activity rows that pass
-- validation, NaN as null, with quarter label and end.
WITH d AS (SELECT DISTINCT * FROM activity_obs),
m AS (SELECT *, CASE WHEN measure IS NULL OR measure = '' OR region IS NULL OR region = '' OR price_adj IS NULL OR price_adj = ''
         OR bld_work_type IS NULL OR bld_work_type = '' OR sector_own IS NULL OR sector_own = ''
         OR type_bldg IS NULL OR type_bldg = '' OR tsest IS NULL OR tsest = '' THEN 'missing_code'
       WHEN freq IS NULL OR freq <> 'Q' THEN 'bad_freq'
       WHEN time_period IS NULL OR NOT regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN 'bad_period' END AS reason FROM d)
SELECT message_id, dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS obs_value, prepared_at, landed_at,
       CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS quarter, CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN last_day(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), CAST(substr(time_period, 7, 1) AS INTEGER) * 3, 1)) END AS quarter_end
FROM m WHERE reason IS NULL
