-- Changed ids with no successful fetch at or after midnight UTC of their change day.
WITH c AS (
    SELECT DISTINCT feed_day, e.id AS id
    FROM (SELECT feed_day, unnest(results) AS e FROM change_feed) WHERE e.id IS NOT NULL
)
SELECT feed_day, id FROM c
WHERE NOT EXISTS (
    SELECT 1 FROM fetch_log f
    WHERE f.tmdb_id = c.id AND f.http_status = 200
      AND epoch_us(f.ts) >= CAST(date_diff('day', DATE '1970-01-01', c.feed_day) AS BIGINT) * 86400000000
)
