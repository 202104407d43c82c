-- Time dimension: one row per distinct rating second with UTC calendar parts.
WITH s AS (
    SELECT DISTINCT "timestamp" AS ts FROM ratings WHERE "timestamp" IS NOT NULL
), d AS (
    SELECT ts, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS dt FROM s
)
SELECT ts AS "timestamp",
       CAST(year(dt) AS INTEGER) AS year,
       CAST(month(dt) AS INTEGER) AS month,
       CAST(day(dt) AS INTEGER) AS day,
       CAST(floor((ts - floor(ts / 86400) * 86400) / 3600) AS INTEGER) AS hour,
       CAST(weekofyear(dt) AS INTEGER) AS week,
       CAST(dayofweek(dt) + 1 AS INTEGER) AS weekday
FROM d
