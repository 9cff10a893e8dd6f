-- Reference SQL (DuckDB dialect) over the landed tables: resolved labels shared by several
-- codes of one dimension.
WITH r AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists
           WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT dimension, label, count(*) AS n_codes, list(code ORDER BY code) AS codes
FROM r GROUP BY ALL HAVING count(*) >= 2
