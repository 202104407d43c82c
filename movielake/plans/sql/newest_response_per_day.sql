-- Per UTC day and id: newest successful body and the id's successful rows that day.
WITH r AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, tmdb_id, ts, content FROM fetch_log WHERE http_status = 200
), w AS (
    SELECT *, count(*) OVER (PARTITION BY day, tmdb_id) AS n_rows,
           row_number() OVER (PARTITION BY day, tmdb_id ORDER BY ts DESC, content DESC NULLS LAST) AS rn
    FROM r
)
SELECT day, tmdb_id, CAST(ts AS TIMESTAMP) AS ts, content, n_rows FROM w WHERE rn = 1
