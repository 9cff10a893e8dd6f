-- Reference SQL (DuckDB dialect) over the landed tables: requests whose latest message failed
-- or that never returned some of the regions asked for.
WITH status AS (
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
),
segments AS (
  SELECT m.*, s.status, string_split(regexp_replace(regexp_extract(m.url,
           '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '^/+', ''), '/') AS segs
  FROM landed_messages m JOIN status s USING (message_id)),
named AS (
  SELECT *, CASE WHEN list_contains(segs, 'data') THEN string_split(segs[list_position(segs, 'data') + 1], ',')[2] END AS dataflow,
         CASE WHEN list_contains(segs, 'data') THEN segs[list_position(segs, 'data') + 2] END AS series_key
  FROM segments),
sent AS (SELECT *, CASE WHEN dataflow IS NULL OR series_key IS NULL THEN url ELSE dataflow || chr(10) || series_key END AS request FROM named),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY request) AS n_messages FROM sent
  QUALIFY row_number() OVER (PARTITION BY request ORDER BY landed_at DESC, message_id DESC) = 1),
asked AS (SELECT DISTINCT request, unnest(string_split(string_split(series_key, '.')[6], '+')) AS region FROM latest),
returned AS (SELECT DISTINCT s.request, o.region FROM sent s JOIN approval_obs o USING (message_id) WHERE s.status = 'loaded'),
counted AS (
  SELECT a.request, count(*) AS n_requested, count(*) FILTER (WHERE r.region IS NULL) AS n_missing
  FROM asked a LEFT JOIN returned r ON r.request = a.request AND r.region = a.region WHERE a.region <> '' GROUP BY ALL)
SELECT url, message_id, dataflow, series_key, CASE WHEN status = 'failed' THEN 'failed' ELSE 'partial' END AS reason,
       coalesce(n_requested, 0) AS n_requested, coalesce(n_missing, 0) AS n_missing, n_messages
FROM latest LEFT JOIN counted USING (request) WHERE status = 'failed' OR n_missing > 0
