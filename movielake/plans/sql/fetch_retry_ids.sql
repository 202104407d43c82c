-- Ids whose latest fetch (ties: 200 first, else smallest status) is 429 or 5xx.
WITH r AS (
    SELECT tmdb_id, http_status, ts,
           row_number() OVER (PARTITION BY tmdb_id ORDER BY ts DESC, (http_status = 200) DESC, http_status) AS rn
    FROM fetch_log
)
SELECT tmdb_id, http_status AS last_status, CAST(ts AS TIMESTAMP) AS last_ts
FROM r WHERE rn = 1 AND (http_status = 429 OR http_status >= 500)
