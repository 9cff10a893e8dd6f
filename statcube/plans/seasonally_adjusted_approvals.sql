-- Reference SQL (DuckDB dialect) over the landed tables: national and state approvals without their yearly pattern.
WITH rows AS MATERIALIZED (
  SELECT region, region_type, work_type, sector, building_type, measure, month,
         CAST(left(month, 4) AS INTEGER) * 12 + CAST(right(month, 2) AS INTEGER) AS m,
         CASE measure WHEN 'jobs_value' THEN jobs_value ELSE dwelling_units END AS value
  FROM {{approvals_monthly}}, (VALUES ('dwelling_units'), ('jobs_value')) v(measure)),
trends AS MATERIALIZED (
  SELECT a.region, a.region_type, a.work_type, a.sector, a.building_type, a.measure, a.month, a.m, a.value,
         CASE WHEN count(b.value) = 13 THEN sum(b.value * CASE WHEN abs(a.m - b.m) = 6 THEN 0.5::DOUBLE ELSE 1 END) / 12 END AS trend
  FROM rows a JOIN rows b ON a.region = b.region AND a.region_type = b.region_type AND a.work_type = b.work_type AND a.sector = b.sector
    AND a.building_type = b.building_type AND a.measure = b.measure AND b.m BETWEEN a.m - 6 AND a.m + 6
  GROUP BY ALL),
names AS (
  SELECT region, region_type, work_type, sector, building_type, measure, m % 12 AS name, avg(value - trend) AS away
  FROM trends WHERE trend IS NOT NULL GROUP BY ALL),
patterns AS (
  SELECT *, away - avg(away) OVER w AS pattern, count(*) OVER w AS n FROM names
  WINDOW w AS (PARTITION BY region, region_type, work_type, sector, building_type, measure))
SELECT t.region, t.region_type, t.work_type, t.sector, t.building_type, t.measure, t.month, t.value, t.trend, p.pattern,
       t.value - p.pattern AS adjusted
FROM trends t LEFT JOIN patterns p ON p.n = 12 AND p.name = t.m % 12 AND p.region = t.region AND p.region_type = t.region_type
  AND p.work_type = t.work_type AND p.sector = t.sector AND p.building_type = t.building_type AND p.measure = t.measure
