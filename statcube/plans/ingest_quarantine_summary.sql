-- Reference SQL (DuckDB dialect) over the landed tables: bad landed rows by table and reason.
WITH a AS (SELECT 'approval_obs' AS source, message_id, CASE WHEN dataflow IS NULL OR dataflow = '' OR measure IS NULL OR measure = '' OR sector IS NULL OR sector = ''
         OR work_type IS NULL OR work_type = '' OR building_type IS NULL OR building_type = ''
         OR region_type IS NULL OR region_type = '' OR region IS NULL OR region = '' THEN 'missing_code'
       WHEN freq IS NULL OR freq <> 'M' THEN 'bad_freq'
       WHEN time_period IS NULL OR NOT regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN 'bad_period' END AS reason FROM (SELECT DISTINCT * FROM approval_obs)),
b AS (SELECT 'activity_obs' AS source, message_id, CASE WHEN measure IS NULL OR measure = '' OR region IS NULL OR region = '' OR price_adj IS NULL OR price_adj = ''
         OR bld_work_type IS NULL OR bld_work_type = '' OR sector_own IS NULL OR sector_own = ''
         OR type_bldg IS NULL OR type_bldg = '' OR tsest IS NULL OR tsest = '' THEN 'missing_code'
       WHEN freq IS NULL OR freq <> 'Q' THEN 'bad_freq'
       WHEN time_period IS NULL OR NOT regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN 'bad_period' END AS reason FROM (SELECT DISTINCT * FROM activity_obs)),
bad AS (SELECT * FROM a WHERE reason IS NOT NULL UNION ALL SELECT * FROM b WHERE reason IS NOT NULL)
SELECT source, reason, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages FROM bad GROUP BY ALL
