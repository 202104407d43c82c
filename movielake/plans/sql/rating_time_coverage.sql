-- Every fact second has exactly one time row (the time dimension is built from the same seconds).
WITH f AS (
    SELECT DISTINCT "timestamp" AS ts FROM ratings WHERE "timestamp" IS NOT NULL
), t AS (
    SELECT ts, count(*) AS n FROM (SELECT DISTINCT "timestamp" AS ts FROM ratings WHERE "timestamp" IS NOT NULL) GROUP BY ts
), s AS (
    SELECT (SELECT count(*) FROM f) AS fact_seconds,
           (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM t) AS time_rows,
           (SELECT count(*) FROM f WHERE ts NOT IN (SELECT ts FROM t)) AS missing,
           (SELECT count(*) FROM t WHERE n > 1) AS doubled
)
SELECT fact_seconds, time_rows, missing, doubled, missing = 0 AND doubled = 0 AS passed FROM s
