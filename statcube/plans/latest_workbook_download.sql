-- Reference SQL (DuckDB dialect) over the landed tables: the download each workbook job reads.
WITH r AS (SELECT *, http_status = 200 AND path IS NOT NULL AS ok FROM download_runs),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY as_of DESC, run_id DESC) AS rk
                        FROM r WHERE ok) WHERE rk = 1),
cnt AS (SELECT workbook, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE ok IS NOT TRUE) AS n_failed
        FROM r GROUP BY ALL)
SELECT b.workbook, b.run_id, b.as_of, b.path, c.n_ok, c.n_failed FROM best b JOIN cnt c USING (workbook)
