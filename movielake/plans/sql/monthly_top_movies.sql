-- The five most-rated movies of each UTC calendar month.
WITH c AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, movie_id, count(*) AS n_rows
    FROM (SELECT movie_id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS d FROM ratings)
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY n_rows DESC, movie_id) AS rank FROM c
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, movie_id, n_rows FROM r WHERE rank <= 5
