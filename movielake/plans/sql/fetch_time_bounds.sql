-- Earliest and latest successful fetch and their number.
SELECT CAST(min(ts) AS TIMESTAMP) AS first_ts, CAST(max(ts) AS TIMESTAMP) AS last_ts, count(*) AS n_success FROM fetch_log WHERE http_status = 200
