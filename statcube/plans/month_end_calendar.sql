-- Reference SQL (DuckDB dialect) over the landed tables: the month-end calendar from
-- 1955-06 to 2024-12, widened to every month of the observation tables.
WITH a AS (SELECT regexp_replace(time_period, '^\s+|\s+$', '', 'g') AS p FROM approval_obs),
q AS (SELECT regexp_replace(time_period, '^\s+|\s+$', '', 'g') AS p FROM activity_obs),
m AS (
  SELECT CAST(substr(p, 1, 4) AS INTEGER) * 12 + CAST(substr(p, 6, 2) AS INTEGER) - 1 AS mi FROM a
  WHERE regexp_matches(p, '^[0-9]{4}-(0[1-9]|1[0-2])$')
  UNION ALL
  SELECT CAST(substr(p, 1, 4) AS INTEGER) * 12 + CAST(substr(p, 7, 1) AS INTEGER) * 3 - 1 AS mi FROM q
  WHERE regexp_matches(p, '^[0-9]{4}-Q[1-4]$')),
b AS (SELECT least(coalesce(min(mi), 1955 * 12 + 5), 1955 * 12 + 5) AS lo,
             greatest(coalesce(max(mi), 2024 * 12 + 11), 2024 * 12 + 11) AS hi FROM m),
s AS (SELECT range AS mi FROM b, range(b.lo, b.hi + 1))
SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month,
       last_day(make_date(CAST(mi // 12 AS INTEGER), CAST(mi % 12 + 1 AS INTEGER), 1)) AS month_end,
       CAST(mi // 12 AS VARCHAR) || 'Q' || CAST((mi % 12) // 3 + 1 AS VARCHAR) AS quarter
FROM s
