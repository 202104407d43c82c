-- Every version of every document: the newest snapshot row, then the best row of each changeset
-- day; versions equal to the one before are left out.
WITH candidates AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, CAST(NULL AS DATE) AS day FROM movie_docs WHERE id IS NOT NULL
    UNION ALL
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day FROM doc_changes WHERE id IS NOT NULL
), versions AS (
    SELECT *, struct_pack(title := title, original_language := original_language, status := status, release_date := release_date, budget := budget, revenue := revenue, runtime := runtime, popularity := popularity, vote_average := vote_average, vote_count := vote_count, tagline := tagline, overview := overview, keywords := keywords, reviews := reviews) AS doc FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title NULLS LAST) = 1
), changed AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY day NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR doc IS DISTINCT FROM lag(doc) OVER w
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from, lead(day) OVER w AS valid_to,
       title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews
FROM changed
WINDOW w AS (PARTITION BY id ORDER BY day NULLS FIRST)
