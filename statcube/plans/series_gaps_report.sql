-- Reference SQL (DuckDB dialect) over the landed tables: approvals series with months
-- missing between their first and last observed month.
WITH m AS (
  SELECT DISTINCT measure, sector, work_type, building_type, region_type, region, CAST(substr(time_period, 1, 4) AS INTEGER) * 12 + CAST(substr(time_period, 6, 2) AS INTEGER) - 1 AS mi
  FROM approval_obs WHERE regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$')),
l AS (SELECT *, lag(mi) OVER (PARTITION BY measure, sector, work_type, building_type, region_type, region ORDER BY mi) AS prev FROM m),
s AS (
  SELECT measure, sector, work_type, building_type, region_type, region, min(mi) AS f, max(mi) AS la, count(*) AS n,
         min(CASE WHEN mi - prev > 1 THEN prev + 1 END) AS fm
  FROM l GROUP BY ALL)
SELECT measure, sector, work_type, building_type, region_type, region, printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month,
       printf('%04d-%02d', la // 12, la % 12 + 1) AS last_month, CAST(la - f + 1 - n AS BIGINT) AS n_missing,
       printf('%04d-%02d', fm // 12, fm % 12 + 1) AS first_missing
FROM s WHERE la - f + 1 - n > 0
