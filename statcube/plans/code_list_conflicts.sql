-- Reference SQL (DuckDB dialect) over the landed tables: codes defined more than once.
WITH cl AS (SELECT * FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL),
per_label AS (SELECT dimension, code, label, min(ordinal) AS first_ord FROM cl GROUP BY ALL),
labs AS (SELECT dimension, code, list(label ORDER BY first_ord, label) AS labels FROM per_label GROUP BY ALL)
SELECT c.dimension, c.code, count(*) AS n_definitions, count(DISTINCT c.label) AS n_labels,
       arg_max(c.label, c.ordinal) AS winning_label, any_value(l.labels) AS labels
FROM cl c JOIN labs l USING (dimension, code) GROUP BY c.dimension, c.code HAVING count(*) >= 2
