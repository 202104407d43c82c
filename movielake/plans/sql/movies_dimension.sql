-- Movie dimension: links joined to documents and catalog; release date split when valid.
WITH link AS (
    SELECT movie_id, regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS t
    FROM film_links
), target AS (
    SELECT movie_id, TRY_CAST(t AS BIGINT) AS doc_id
    FROM link
    WHERE regexp_full_match(t, '[0-9]+')
), doc AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(release_date, '%Y-%m-%d') END AS rd
    FROM movie_docs
)
SELECT f.movie_id AS ml_movie_id, d.id AS tmdb_movie_id, f.genres AS ml_genre,
       CAST(year(d.rd) AS INTEGER) AS release_year,
       CAST(month(d.rd) AS INTEGER) AS release_month,
       CAST(day(d.rd) AS INTEGER) AS release_day,
       d.budget, d.revenue, d.title, d.vote_average, d.vote_count
FROM target l
JOIN doc d ON d.id = l.doc_id
JOIN films f ON f.movie_id = l.movie_id
