-- Reference SQL (DuckDB dialect) over the landed tables: the dotted request key of every
-- approvals series.
SELECT DISTINCT dataflow, measure, sector, work_type, building_type, region_type, region,
  concat_ws('.', coalesce(measure, ''), coalesce(sector, ''), coalesce(work_type, ''), coalesce(building_type, ''),
            coalesce(region_type, ''), coalesce(region, ''), 'M') AS series_key
FROM approval_obs
