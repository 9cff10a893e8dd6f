-- Reference SQL (DuckDB dialect) over the landed tables: approvals values far from the median of the 24 months before.
WITH cells AS MATERIALIZED (
  SELECT *, CAST(left(month, 4) AS INTEGER) * 12 + CAST(right(month, 2) AS INTEGER) AS m
  FROM {{densified_approvals}} WHERE obs_value IS NOT NULL),
earlier AS (
  SELECT *, list(obs_value) OVER (PARTITION BY measure, sector, work_type, building_type, region_type, region ORDER BY m
                                  RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS seen FROM cells),
usual AS (SELECT *, list_median(seen) AS usual FROM earlier WHERE len(seen) >= 12),
spread AS (SELECT *, greatest(list_median(list_transform(seen, lambda v: abs(v - usual))), 1.0) AS spread FROM usual)
SELECT measure, sector, work_type, building_type, region_type, region, month, obs_value, usual, spread,
       (obs_value - usual) / spread AS distance, len(seen) AS n_earlier
FROM spread WHERE abs((obs_value - usual) / spread) > 10
