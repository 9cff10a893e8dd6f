-- Reference SQL (DuckDB dialect) over the landed tables: whether each download holds the
-- release its run asked for.
WITH latest AS (SELECT path, max(CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS serial FROM workbook_cells
                WHERE sheet = 'Data1' AND col = 1 AND row >= 11 GROUP BY ALL),
j AS (SELECT r.*, l.serial FROM download_runs r LEFT JOIN latest l USING (path)),
q AS (SELECT run_id, workbook, as_of, http_status, path,
        CASE WHEN workbook = 'demolitions' THEN CAST(year(CASE WHEN month(as_of - INTERVAL 2 MONTH) % 3 = 0 THEN as_of - INTERVAL 2 MONTH ELSE date_trunc('quarter', as_of - INTERVAL 2 MONTH) - INTERVAL 1 MONTH END) AS VARCHAR) || 'Q' || CAST(quarter(CASE WHEN month(as_of - INTERVAL 2 MONTH) % 3 = 0 THEN as_of - INTERVAL 2 MONTH ELSE date_trunc('quarter', as_of - INTERVAL 2 MONTH) - INTERVAL 1 MONTH END) AS VARCHAR) ELSE CAST(year((as_of - INTERVAL 6 MONTH)) AS VARCHAR) || 'Q' || CAST(quarter((as_of - INTERVAL 6 MONTH)) AS VARCHAR) END AS expected_quarter,
        CAST(year((DATE '1899-12-30' + serial)) AS VARCHAR) || 'Q' || CAST(quarter((DATE '1899-12-30' + serial)) AS VARCHAR) AS actual_quarter
      FROM j)
SELECT run_id, workbook, as_of, expected_quarter, actual_quarter,
       CASE WHEN http_status IS NULL OR http_status <> 200 OR path IS NULL THEN 'failed'
            WHEN actual_quarter >= expected_quarter THEN 'ok' ELSE 'stale' END AS status
FROM q
