-- Per user: rows, distinct movies, mean rating and active period.
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ratings GROUP BY user_id
