-- Reference SQL (DuckDB dialect) over the landed tables: distinct approvals rows that
-- pass validation, NaN as null, with the month's end.
WITH d AS (SELECT DISTINCT * FROM approval_obs),
m AS (SELECT *, CASE WHEN dataflow IS NULL OR dataflow = '' OR measure IS NULL OR measure = '' OR sector IS NULL OR sector = ''
         OR work_type IS NULL OR work_type = '' OR building_type IS NULL OR building_type = ''
         OR region_type IS NULL OR region_type = '' OR region IS NULL OR region = '' THEN 'missing_code'
       WHEN freq IS NULL OR freq <> 'M' THEN 'bad_freq'
       WHEN time_period IS NULL OR NOT regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN 'bad_period' END AS reason FROM d)
SELECT message_id, dataflow, measure, sector, work_type, building_type, region_type, region, time_period, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS obs_value, obs_status, obs_comment,
       prepared_at, landed_at, CASE WHEN regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN last_day(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), CAST(substr(time_period, 6, 2) AS INTEGER), 1)) END AS period_end
FROM m WHERE reason IS NULL
