-- Reference SQL (DuckDB dialect) over the landed tables: download runs per workbook and
-- release tag.
WITH r AS (SELECT *, CASE WHEN workbook = 'demolitions' THEN lower(strftime(as_of - INTERVAL 2 MONTH, '%b-%Y')) ELSE lower(strftime(date_trunc('quarter', as_of - INTERVAL 6 MONTH) + INTERVAL 2 MONTH, '%b-%Y')) END AS release_tag,
                  coalesce(http_status = 200 AND path IS NOT NULL, false) AS ok FROM download_runs),
best AS (SELECT * FROM (SELECT workbook, release_tag, path,
           row_number() OVER (PARTITION BY workbook, release_tag ORDER BY as_of DESC, run_id DESC) AS rk
         FROM r WHERE ok) WHERE rk = 1)
SELECT r.workbook, r.release_tag, count(*) FILTER (WHERE r.ok) AS n_ok, count(*) FILTER (WHERE NOT r.ok) AS n_failed,
       min(r.as_of) AS first_as_of, max(r.as_of) AS last_as_of, any_value(b.path) AS latest_path
FROM r LEFT JOIN best b ON b.workbook = r.workbook AND b.release_tag IS NOT DISTINCT FROM r.release_tag
GROUP BY r.workbook, r.release_tag
