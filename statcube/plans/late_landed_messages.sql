-- Reference SQL (DuckDB dialect) over the landed tables: messages landed more than 7 days
-- after their release was prepared.
WITH m AS (SELECT * FROM landed_messages WHERE prepared_at IS NOT NULL)
SELECT message_id, prepared_at, landed_at,
       (epoch_us(landed_at) - epoch_us(prepared_at)) / 3600000000.0 AS delay_hours,
       EXISTS (SELECT 1 FROM m m2 WHERE m2.prepared_at > m.prepared_at AND m2.landed_at < m.landed_at) AS overtaken
FROM m WHERE landed_at > prepared_at + INTERVAL 7 DAY
