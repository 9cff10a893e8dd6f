-- Reference SQL (DuckDB dialect) over the landed tables: every approvals series with its
-- span, month count, null count and vintages.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
      row_number() OVER (PARTITION BY dataflow, measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END DESC NULLS LAST) AS rn
    FROM approval_obs) WHERE rn = 1),
best AS (
  SELECT * FROM (
    SELECT measure, sector, work_type, building_type, region_type, region, time_period, v,
      row_number() OVER (PARTITION BY measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rk
    FROM cur) WHERE rk = 1)
SELECT b.measure, b.sector, b.work_type, b.building_type, b.region_type, b.region,
       min(b.time_period) AS first_month, max(b.time_period) AS last_month, count(*) AS n_months,
       count(*) FILTER (WHERE b.v IS NULL) AS n_null,
       (SELECT list(DISTINCT c.dataflow ORDER BY c.dataflow) FROM cur c
        WHERE c.measure = b.measure AND c.sector = b.sector AND c.work_type = b.work_type
          AND c.building_type = b.building_type AND c.region_type = b.region_type AND c.region = b.region) AS dataflows
FROM best b GROUP BY ALL
