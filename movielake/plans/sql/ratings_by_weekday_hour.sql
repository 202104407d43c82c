-- Rows and mean rating per UTC weekday (Sunday = 1) and hour.
SELECT CAST(dayofweek(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) + 1 AS INTEGER) AS weekday,
       CAST(floor(("timestamp" - floor("timestamp" / 86400) * 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS n_rows, avg(rating) AS avg_rating
FROM ratings GROUP BY 1, 2
