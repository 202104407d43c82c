-- Every rating with its movie dimension rows; NULL movie columns when there is none.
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
SELECT r.user_id, r.movie_id AS ml_movie_id, r."timestamp", r.rating,
       m.tmdb_movie_id, m.title, m.ml_genre, m.release_year
FROM ratings r LEFT JOIN movies m ON m.ml_movie_id = r.movie_id
