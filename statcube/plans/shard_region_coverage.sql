-- Reference SQL (DuckDB dialect) over the landed tables: requested small areas that a
-- successful shard request returned no observations for.
WITH m AS (SELECT message_id, string_split(regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '^/+', ''), '/') AS segs FROM landed_messages WHERE http_status = 200),
k AS (SELECT message_id, CASE WHEN list_position(segs, 'data') IS NOT NULL THEN segs[list_position(segs, 'data') + 2] END AS skey FROM m),
p AS (SELECT message_id, string_split(skey, '.')[6] AS pos FROM k),
req AS (SELECT DISTINCT message_id, unnest(string_split(pos, '+')) AS region FROM p WHERE pos IS NOT NULL AND pos <> ''),
ret AS (SELECT DISTINCT message_id, region FROM approval_obs),
flag AS (SELECT r.message_id, r.region, t.region IS NOT NULL AS returned FROM req r
         LEFT JOIN ret t ON t.message_id = r.message_id AND t.region = r.region),
cnt AS (SELECT message_id, count(*) AS n_requested, count(*) FILTER (WHERE returned) AS n_returned FROM flag GROUP BY ALL)
SELECT f.message_id, f.region, c.n_requested, c.n_returned,
       c.n_returned >= 1 AND c.n_returned <= c.n_requested - 1 AS partial
FROM flag f JOIN cnt c USING (message_id) WHERE NOT f.returned
