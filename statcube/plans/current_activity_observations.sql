-- Reference SQL (DuckDB dialect) over the landed tables: the latest revision of every
-- activity observation with its version and row counts.
WITH base AS (SELECT *, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v FROM activity_obs),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period
      ORDER BY prepared_at DESC, landed_at DESC, message_id DESC, v DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period) AS n_rows
  FROM base),
versions AS (SELECT dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period, count(*) AS n_versions FROM (SELECT DISTINCT dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period, prepared_at, v FROM base) GROUP BY ALL)
SELECT r.dataflow, r.measure, r.region, r.price_adj, r.bld_work_type, r.sector_own, r.type_bldg, r.tsest,
       r.time_period, r.v AS obs_value, r.prepared_at, r.landed_at, r.message_id, n.n_versions, r.n_rows
FROM ranked r JOIN versions n USING (dataflow, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, time_period) WHERE r.rn = 1
