-- Distinct rating seconds per UTC calendar year.
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS seconds
FROM (SELECT DISTINCT "timestamp" AS ts FROM ratings WHERE "timestamp" IS NOT NULL)
GROUP BY 1
