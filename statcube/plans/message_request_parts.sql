-- Reference SQL (DuckDB dialect) over the landed tables: agency, dataflow, version and
-- series key of each landed request URL.
WITH m AS (SELECT message_id, string_split(regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '^/+', ''), '/') AS segs FROM landed_messages),
k AS (SELECT message_id,
        CASE WHEN list_position(segs, 'data') IS NOT NULL THEN segs[list_position(segs, 'data') + 1] END AS ref,
        CASE WHEN list_position(segs, 'data') IS NOT NULL THEN segs[list_position(segs, 'data') + 2] END AS skey
      FROM m)
SELECT message_id, string_split(ref, ',')[1] AS agency, string_split(ref, ',')[2] AS dataflow,
       string_split(ref, ',')[3] AS version, skey AS series_key, string_split(skey, '.') AS key_positions
FROM k
