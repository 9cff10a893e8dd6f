-- Reference SQL (DuckDB dialect) over the landed tables: approvals totals that disagree with the sum of their parts.
WITH parts (dimension, total_code, code) AS (
  SELECT dimension, total_code, unnest(string_split(codes, ' ')) FROM (VALUES
    ('sector', '9', '1 5'), ('work_type', 'TOT', '1 2 7'), ('work_type', '8', '2 7'),
    ('building_type', 'TOT', '100 700'), ('building_type', '100', '110 150'), ('building_type', '150', '120 130'),
    ('building_type', '120', '121 122'), ('building_type', '700', '200 300 400'), ('building_type', '200', '210 220 230 290'),
    ('building_type', '300', '310 320 330 390'), ('building_type', '400', '410 420 430 440 450 469 490')) v(dimension, total_code, codes)),
cells AS MATERIALIZED (SELECT * FROM {{densified_approvals}} WHERE obs_value IS NOT NULL),
sums AS (
  SELECT p.dimension, t.measure, t.sector, t.work_type, t.building_type, t.region_type, t.region, t.month, t.obs_value AS total,
         sum(c.obs_value) AS parts_sum, count(c.obs_value) AS n_parts, count(*) AS n_all
  FROM cells t
  JOIN parts p ON p.total_code = CASE p.dimension WHEN 'sector' THEN t.sector WHEN 'work_type' THEN t.work_type ELSE t.building_type END
  LEFT JOIN cells c ON c.measure = t.measure AND c.region_type = t.region_type AND c.region = t.region AND c.month = t.month
    AND c.sector = CASE p.dimension WHEN 'sector' THEN p.code ELSE t.sector END
    AND c.work_type = CASE p.dimension WHEN 'work_type' THEN p.code ELSE t.work_type END
    AND c.building_type = CASE p.dimension WHEN 'building_type' THEN p.code ELSE t.building_type END
  GROUP BY ALL)
SELECT dimension, measure, sector, work_type, building_type, region_type, region, month,
       CASE WHEN n_parts = n_all THEN 'unequal' ELSE 'exceeded' END AS finding,
       total, parts_sum, CAST(n_parts AS INTEGER) AS n_parts, total - parts_sum AS difference
FROM sums
WHERE (n_parts = n_all AND abs(total - parts_sum) > 0.25) OR (n_parts BETWEEN 1 AND n_all - 1 AND parts_sum - total > 0.25)
