-- Reference SQL (DuckDB dialect) over the landed tables: small-area approvals added up to the areas that contain them.
WITH small AS MATERIALIZED (SELECT * FROM {{small_area_year_end}}),
areas AS (SELECT 'SA3' AS region_type, left(region, 5) AS area, * FROM small UNION ALL SELECT 'SA4', left(region, 3), * FROM small),
sums AS (
  SELECT region_type, area AS region, work_type, sector, building_type, month, sum(dwelling_units) AS dwelling_units,
         sum(jobs_value) AS jobs_value, sum(jobs_count) AS jobs_count, count(*) AS n_areas, count(dwelling_units) AS n_reporting,
         any_value(month_end) AS month_end
  FROM areas GROUP BY region_type, area, work_type, sector, building_type, month)
SELECT * EXCLUDE (month_end),
       CASE WHEN count(dwelling_units) OVER w = 12 THEN sum(dwelling_units) OVER w END AS year_end_dwelling_units,
       CASE WHEN count(jobs_value) OVER w = 12 THEN sum(jobs_value) OVER w END AS year_end_jobs_value, month_end
FROM sums
WINDOW w AS (PARTITION BY region_type, region, work_type, sector, building_type ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
