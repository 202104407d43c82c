-- Newest successful body per id; ties on time go to the greatest body, a body before NULL.
WITH r AS (
    SELECT tmdb_id, ts, content,
           row_number() OVER (PARTITION BY tmdb_id ORDER BY ts DESC, content DESC NULLS LAST) AS rn
    FROM fetch_log WHERE http_status = 200
)
SELECT tmdb_id, CAST(ts AS TIMESTAMP) AS ts, content FROM r WHERE rn = 1
