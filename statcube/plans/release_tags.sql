-- Reference SQL (DuckDB dialect) over the landed tables: the release tag each download run should fetch.
SELECT run_id, workbook, as_of, lower(strftime(as_of - INTERVAL 2 MONTH, '%b-%Y')) AS monthly_tag, lower(strftime(date_trunc('quarter', as_of - INTERVAL 6 MONTH) + INTERVAL 2 MONTH, '%b-%Y')) AS quarterly_tag,
       CASE WHEN workbook = 'demolitions' THEN lower(strftime(as_of - INTERVAL 2 MONTH, '%b-%Y')) ELSE lower(strftime(date_trunc('quarter', as_of - INTERVAL 6 MONTH) + INTERVAL 2 MONTH, '%b-%Y')) END AS release_tag
FROM download_runs
