-- Per changeset day: documents whose row of the search table differs from the day before.
WITH candidates AS (
    SELECT id, title, keywords, tagline, overview, vote_count, popularity, CAST(NULL AS DATE) AS day FROM movie_docs WHERE id IS NOT NULL
    UNION ALL
    SELECT id, title, keywords, tagline, overview, vote_count, popularity, day FROM doc_changes WHERE id IS NOT NULL
), versions AS (
    SELECT id, day, CASE WHEN len(keywords.keywords) > 0 THEN struct_pack(title := title,
        keywords := array_to_string([k.name FOR k IN keywords.keywords IF k.name IS NOT NULL], ' '), tagline := tagline, overview := overview) END AS now
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title NULLS LAST) = 1
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY id ORDER BY day NULLS FIRST) AS before FROM versions
)
SELECT day, id AS tmdb_id, CASE WHEN now IS NULL THEN 'delete' ELSE 'put' END AS action, now.title, now.keywords, now.tagline, now.overview
FROM compared WHERE day IS NOT NULL AND now IS DISTINCT FROM before
