-- Reference SQL (DuckDB dialect) over the landed tables: approvals rows of dataflow
-- BA_SA2 matching the series key ...TOT+110.AUS+STE..M.
SELECT message_id, dataflow, measure, sector, work_type, building_type, region_type, region, freq, time_period, obs_value, prepared_at, landed_at
FROM approval_obs
WHERE dataflow = 'BA_SA2' AND building_type IN ('TOT', '110') AND region_type IN ('AUS', 'STE') AND freq = 'M'
