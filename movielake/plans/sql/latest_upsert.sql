-- Newest version per id: a change beats the snapshot, a later day an earlier one;
-- ties go to more votes, then higher popularity, then the smaller title.
WITH c AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, CAST(NULL AS DATE) AS version_day FROM movie_docs WHERE id IS NOT NULL
    UNION ALL
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day AS version_day FROM doc_changes WHERE id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version_day DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn FROM c
)
SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, version_day FROM r WHERE rn = 1
