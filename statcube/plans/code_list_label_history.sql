-- Reference SQL (DuckDB dialect) over the landed tables: every label of a code, in
-- definition order, with the ordinals between which it held.
WITH defined AS (
  SELECT *, CASE WHEN lag(ordinal) OVER w IS NULL OR label IS DISTINCT FROM lag(label) OVER w THEN ordinal END AS start
  FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL
  WINDOW w AS (PARTITION BY dimension, code ORDER BY ordinal)),
runs AS (
  SELECT dimension, code, start, min(label) AS label, count(*) AS n_definitions
  FROM (SELECT dimension, code, label, max(start) OVER (PARTITION BY dimension, code ORDER BY ordinal) AS start FROM defined)
  GROUP BY ALL)
SELECT dimension, code, CAST(row_number() OVER w AS INTEGER) AS position, label, start AS from_ordinal,
       lead(start) OVER w AS until_ordinal, n_definitions
FROM runs WINDOW w AS (PARTITION BY dimension, code ORDER BY start)
