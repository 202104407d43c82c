-- Per normalised keyword: rated catalog movies carrying it, their ratings and mean rating.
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
), doc_kw AS (
    SELECT id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS keyword
    FROM (SELECT id, unnest(list_transform(struct_extract(keywords, 'keywords'), lambda k: k.name)) AS name
          FROM movie_docs WHERE id IS NOT NULL)
    WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
),
movie_kw AS (
    SELECT DISTINCT m.ml_movie_id AS movie_id, k.keyword
    FROM movies m JOIN doc_kw k ON k.id = m.tmdb_movie_id
)
SELECT mk.keyword, count(DISTINCT mk.movie_id) AS n_movies, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM movie_kw mk JOIN ratings r ON r.movie_id = mk.movie_id
WHERE r.rating IS NOT NULL GROUP BY mk.keyword
