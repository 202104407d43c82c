-- Per UTC calendar year: rows, raters, rated movies and mean rating.
SELECT CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM ratings GROUP BY 1
