-- Twenty terms per genre whose share of the genre's reviews most exceeds that of other reviews.
WITH latest AS (
    SELECT * FROM movie_docs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title NULLS LAST) = 1
), link AS (
    SELECT movie_id, regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS t FROM film_links
), linked AS (
    SELECT d.id, f.movie_id, f.genres FROM link JOIN latest d ON regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) = d.id JOIN films f USING (movie_id)
), genres AS (
    SELECT DISTINCT id, genre FROM (SELECT id, unnest(string_split(genres, '|')) AS genre FROM linked) WHERE genre NOT IN ('', '(no genres listed)')
), reviews AS (
    SELECT row_number() OVER () AS review, id, content FROM (SELECT id, unnest(reviews.results).content AS content FROM latest WHERE id IN (SELECT id FROM linked))
    WHERE content IS NOT NULL
), held AS (
    SELECT DISTINCT review, id, unnest(list_transform(regexp_extract_all(content, '[\p{L}\p{M}\p{Nd}]+'), lambda t: lower(t))) AS term FROM reviews
), sizes AS (
    SELECT genre, count(*) AS g, (SELECT count(*) FROM reviews) - count(*) AS r FROM reviews JOIN genres USING (id) GROUP BY genre
), counts AS (
    SELECT genre, term, count(*) AS a, any_value(everywhere) - count(*) AS b
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS everywhere FROM held) JOIN genres USING (id) GROUP BY genre, term
), scored AS (
    SELECT genre, term, a, b, 2 * (a * ln(a / (g * ((a + b) / (g + r)))) + CASE WHEN b > 0 THEN b * ln(b / (r * ((a + b) / (g + r)))) ELSE 0 END) AS score
    FROM counts JOIN sizes USING (genre) WHERE a * r > b * g
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank, term, a AS n_reviews, b AS n_other, score
FROM scored
QUALIFY rank <= 20
