-- Responses and distinct ids per UTC day and status.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, http_status, count(*) AS rows, count(DISTINCT tmdb_id) AS ids
FROM fetch_log GROUP BY 1, 2
