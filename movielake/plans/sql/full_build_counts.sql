-- Rows of the merged snapshot and of the four result tables built on it.
WITH c AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, CAST(NULL AS DATE) AS version_day FROM movie_docs WHERE id IS NOT NULL
    UNION ALL
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day AS version_day FROM doc_changes WHERE id IS NOT NULL
), snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version_day DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn FROM c) WHERE rn = 1
), links AS (
    SELECT movie_id, TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS doc_id
    FROM film_links WHERE regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
)
SELECT 'snapshot' AS "table", (SELECT count(*) FROM snap) AS rows
UNION ALL SELECT 'movies', (SELECT count(*) FROM links l JOIN snap d ON d.id = l.doc_id JOIN films f ON f.movie_id = l.movie_id)
UNION ALL SELECT 'rating', (SELECT count(*) FROM ratings)
UNION ALL SELECT 'rating_time', (SELECT count(DISTINCT "timestamp") FROM ratings)
UNION ALL SELECT 'movie_for_search', (SELECT count(*) FROM snap WHERE len(struct_extract(keywords, 'keywords')) > 0)
