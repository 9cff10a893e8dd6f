-- Reference SQL (DuckDB dialect) over the landed tables: groups of successful downloads
-- with identical cells.
WITH ok AS (SELECT run_id, workbook, path FROM download_runs WHERE http_status = 200 AND path IS NOT NULL),
c AS (SELECT DISTINCT path, sheet || chr(1) || CAST(row AS VARCHAR) || chr(1) || CAST(col AS VARCHAR) || chr(1) || coalesce(cell, chr(0)) AS k
      FROM workbook_cells WHERE path IN (SELECT path FROM ok)),
sig AS (SELECT path, list(k ORDER BY k) AS s FROM c GROUP BY ALL),
r AS (SELECT o.*, sig.s FROM ok o LEFT JOIN sig USING (path)),
g AS (SELECT workbook, s, arg_min(path, run_id) AS canonical_path, count(*) AS n_copies FROM r GROUP BY ALL)
SELECT r.path, r.workbook, r.run_id, g.canonical_path, g.n_copies
FROM r JOIN g ON g.workbook = r.workbook AND g.s IS NOT DISTINCT FROM r.s
