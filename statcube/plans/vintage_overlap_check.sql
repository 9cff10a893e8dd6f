-- Reference SQL (DuckDB dialect) over the landed tables: approvals series-months present
-- in both vintages.
SELECT measure, sector, work_type, building_type, region_type, region, time_period,
       count(*) FILTER (WHERE dataflow = 'BA_SA2_2016-21') AS n_old,
       count(*) FILTER (WHERE dataflow = 'BA_SA2') AS n_new
FROM approval_obs GROUP BY ALL
HAVING count(*) FILTER (WHERE dataflow = 'BA_SA2_2016-21') > 0 AND count(*) FILTER (WHERE dataflow = 'BA_SA2') > 0
