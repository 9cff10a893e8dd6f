-- Reference SQL (DuckDB dialect) over the landed tables: load status and row count of
-- every landed approvals message.
WITH counts AS (SELECT message_id, count(*) AS n_rows FROM approval_obs GROUP BY ALL),
joined AS (
  SELECT coalesce(m.message_id, c.message_id) AS message_id, m.url, m.http_status, m.content_type,
         coalesce(c.n_rows, 0) AS n_rows, m.message_id IS NOT NULL AS known
  FROM landed_messages m FULL OUTER JOIN counts c ON m.message_id = c.message_id),
status AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_message'
                 WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
                 WHEN content_type IS NULL OR NOT contains(lower(content_type), 'sdmx') THEN 'content_type'
                 WHEN n_rows = 0 THEN 'empty' END AS reason
  FROM joined)
SELECT message_id, url, http_status, CAST(n_rows AS BIGINT) AS n_rows,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'failed' END AS status, reason
FROM status
