-- Successful bodies with their UTC fetch day (the default window covers every such row).
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, tmdb_id, content FROM fetch_log WHERE http_status = 200
