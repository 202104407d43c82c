-- Per changed document and feed day: the first successful fetch from the day's start on, and the
-- failed ones before it.
WITH changed AS (
    SELECT DISTINCT feed_day, e.id AS id FROM (SELECT feed_day, unnest(results) AS e FROM change_feed) WHERE e.id IS NOT NULL
), answered AS (
    SELECT feed_day, id, min(ts) AS fetched_at FROM changed LEFT JOIN fetch_log ON tmdb_id = id AND http_status = 200 AND ts >= feed_day
    GROUP BY feed_day, id
)
SELECT feed_day, id, fetched_at, (epoch_us(fetched_at) - epoch_us(CAST(feed_day AS TIMESTAMP))) / 3.6e9 AS delay_hours,
       (SELECT count(*) FROM fetch_log WHERE tmdb_id = id AND http_status <> 200 AND ts >= feed_day AND (fetched_at IS NULL OR ts < fetched_at)) AS n_failed
FROM answered
