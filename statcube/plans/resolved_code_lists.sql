-- Reference SQL (DuckDB dialect) over the landed tables: one label per dimension and code.
SELECT dimension, code, arg_max(label, ordinal) AS label, max(ordinal) AS ordinal, count(*) AS n_definitions
FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL
