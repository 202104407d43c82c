-- Per release year of the movie dimension: movies, known budget and revenue, mean vote.
WITH movies AS (
    SELECT f.movie_id AS ml_movie_id, d.id AS tmdb_movie_id, f.genres AS ml_genre,
           CAST(year(d.rd) AS INTEGER) AS release_year, d.budget, d.revenue, d.title,
           d.vote_average, d.vote_count
    FROM (SELECT movie_id, TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS doc_id
          FROM film_links
          WHERE regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')) l
    JOIN (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(release_date, '%Y-%m-%d') END AS rd
          FROM movie_docs) d ON d.id = l.doc_id
    JOIN films f ON f.movie_id = l.movie_id
)
SELECT release_year, count(*) AS n_movies,
       avg(budget) FILTER (WHERE budget > 0) AS avg_budget,
       avg(revenue) FILTER (WHERE revenue > 0) AS avg_revenue,
       avg(vote_average) FILTER (WHERE vote_count > 0) AS avg_vote
FROM movies WHERE release_year IS NOT NULL GROUP BY release_year
