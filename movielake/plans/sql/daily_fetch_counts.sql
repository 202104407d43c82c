-- Successful fetches per UTC day over the whole span, empty days included.
WITH ok AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day FROM fetch_log WHERE http_status = 200
), b AS (
    SELECT min(day) AS lo, max(day) AS hi FROM ok
), cal AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL
)
SELECT cal.day, count(ok.day) AS n FROM cal LEFT JOIN ok ON ok.day = cal.day GROUP BY cal.day
