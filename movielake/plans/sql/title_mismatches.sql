-- Movie dimension rows whose document title does not begin the catalog title (article moved).
WITH links AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS doc_id
    FROM film_links
), movies AS (
    SELECT f.movie_id AS ml_movie_id, d.id AS tmdb_movie_id, d.title
    FROM links l JOIN movie_docs d ON d.id = l.doc_id JOIN films f ON f.movie_id = l.movie_id
),
c AS (
    SELECT m.ml_movie_id, m.tmdb_movie_id, f.title AS catalog_title, m.title,
           split_part(f.title, ' (', 1) AS head, position(' (' IN f.title) > 0 AS has_paren
    FROM movies m JOIN films f ON f.movie_id = m.ml_movie_id
), k AS (
    SELECT *, CASE WHEN has_paren AND regexp_matches(head, ', (The|A|An)$')
                   THEN regexp_extract(head, ', (The|A|An)$', 1) || ' ' || regexp_replace(head, ', (The|A|An)$', '')
                        || substr(catalog_title, length(head) + 1)
                   ELSE catalog_title END AS canon
    FROM c
)
SELECT ml_movie_id, tmdb_movie_id, catalog_title, title FROM k
WHERE title IS NULL OR NOT starts_with(canon, title || ' (')
