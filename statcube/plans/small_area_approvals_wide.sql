-- Reference SQL (DuckDB dialect) over the landed tables: small-area approvals, one row
-- per series and vintage with a map over that vintage's months.
WITH counts AS (SELECT message_id, count(*) AS n_rows FROM approval_obs GROUP BY ALL),
joined AS (
  SELECT coalesce(m.message_id, c.message_id) AS message_id, m.url, m.http_status, m.content_type,
         coalesce(c.n_rows, 0) AS n_rows, m.message_id IS NOT NULL AS known
  FROM landed_messages m FULL OUTER JOIN counts c ON m.message_id = c.message_id),
status AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_message'
                 WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
                 WHEN content_type IS NULL OR NOT contains(lower(content_type), 'sdmx') THEN 'content_type'
                 WHEN n_rows = 0 THEN 'empty' END AS reason
  FROM joined),
slice AS (
  SELECT * FROM approval_obs
  WHERE region_type = 'SA2'
    AND building_type IN ('TOT','150','130','134','133','132','131','120','122','121','110','100','700')
    AND message_id IN (SELECT message_id FROM status WHERE reason IS NULL)),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM slice) WHERE rn = 1),
months AS (SELECT DISTINCT dataflow, time_period FROM slice),
series AS (SELECT DISTINCT dataflow, measure, sector, work_type, building_type, region FROM cur),
grid AS (
  SELECT s.*, m.time_period, c.v FROM series s JOIN months m USING (dataflow)
  LEFT JOIN cur c USING (dataflow, measure, sector, work_type, building_type, region, time_period)),
labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists
           WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
wide AS (
  SELECT g.dataflow, g.measure, g.sector, g.work_type, g.building_type, g.region,
         any_value(l1.label) AS region_label, any_value(l2.label) AS building_type_label,
         map(list(g.time_period ORDER BY g.time_period), list(g.v ORDER BY g.time_period)) AS "values"
  FROM grid g
  LEFT JOIN labels l1 ON l1.dimension = 'REGION' AND l1.code = g.region
  LEFT JOIN labels l2 ON l2.dimension = 'BUILDING_TYPE' AND l2.code = g.building_type
  GROUP BY g.dataflow, g.measure, g.sector, g.work_type, g.building_type, g.region)
SELECT * FROM wide
