-- Reference SQL (DuckDB dialect) over the landed tables: every period label of the
-- observation tables with its label, period end and row count.
WITH p AS (SELECT freq, time_period FROM approval_obs UNION ALL SELECT freq, time_period FROM activity_obs),
c AS (SELECT freq, time_period, count(*) AS n_rows FROM p GROUP BY ALL)
SELECT freq, time_period,
  CASE WHEN freq = 'M' AND regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN time_period
       WHEN freq = 'Q' AND regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN substr(time_period, 1, 4) || 'Q' || substr(time_period, 7, 1) END AS label,
  CASE WHEN freq = 'M' AND regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN CASE WHEN regexp_matches(time_period, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN last_day(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), CAST(substr(time_period, 6, 2) AS INTEGER), 1)) END
       WHEN freq = 'Q' AND regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN CASE WHEN regexp_matches(time_period, '^[0-9]{4}-Q[1-4]$') THEN last_day(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), CAST(substr(time_period, 7, 1) AS INTEGER) * 3, 1)) END END AS period_end,
  n_rows
FROM c
