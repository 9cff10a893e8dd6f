-- Reference SQL (DuckDB dialect) over the landed tables: building-type members in
-- code-list order.
WITH r AS (SELECT code, arg_max(label, ordinal) AS label, min(ordinal) AS first_ord
           FROM code_lists WHERE dimension = 'BUILDING_TYPE' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_ord, code) AS INTEGER) AS position, code, label FROM r
