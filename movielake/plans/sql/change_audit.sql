-- Each day's changed ids: insert or update against the version they replace, changed fields.
WITH day_best AS (
    SELECT * FROM (
        SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day,
               row_number() OVER (PARTITION BY day, id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn
        FROM doc_changes WHERE id IS NOT NULL) WHERE rn = 1
), snap_best AS (
    SELECT * FROM (
        SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, CAST(NULL AS DATE) AS day,
               row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn
        FROM movie_docs WHERE id IS NOT NULL) WHERE rn = 1
), hist AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day FROM day_best
    UNION ALL
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews, day FROM snap_best
), w AS (
    SELECT day, id, struct_pack(id := id, title := title, original_language := original_language, status := status, release_date := release_date, budget := budget, revenue := revenue, runtime := runtime, popularity := popularity, vote_average := vote_average, vote_count := vote_count, tagline := tagline, overview := overview, keywords := keywords, reviews := reviews) AS cur,
           lag(struct_pack(id := id, title := title, original_language := original_language, status := status, release_date := release_date, budget := budget, revenue := revenue, runtime := runtime, popularity := popularity, vote_average := vote_average, vote_count := vote_count, tagline := tagline, overview := overview, keywords := keywords, reviews := reviews)) OVER (PARTITION BY id ORDER BY day ASC NULLS FIRST) AS prev
    FROM hist
)
SELECT day, id,
       CASE WHEN prev IS NULL THEN 'insert' ELSE 'update' END AS kind,
       CASE WHEN prev IS NOT NULL THEN list_sort(list_filter([
                CASE WHEN cur.id IS DISTINCT FROM prev.id THEN 'id' END,
                CASE WHEN cur.title IS DISTINCT FROM prev.title THEN 'title' END,
                CASE WHEN cur.original_language IS DISTINCT FROM prev.original_language THEN 'original_language' END,
                CASE WHEN cur.status IS DISTINCT FROM prev.status THEN 'status' END,
                CASE WHEN cur.release_date IS DISTINCT FROM prev.release_date THEN 'release_date' END,
                CASE WHEN cur.budget IS DISTINCT FROM prev.budget THEN 'budget' END,
                CASE WHEN cur.revenue IS DISTINCT FROM prev.revenue THEN 'revenue' END,
                CASE WHEN cur.runtime IS DISTINCT FROM prev.runtime THEN 'runtime' END,
                CASE WHEN cur.popularity IS DISTINCT FROM prev.popularity THEN 'popularity' END,
                CASE WHEN cur.vote_average IS DISTINCT FROM prev.vote_average THEN 'vote_average' END,
                CASE WHEN cur.vote_count IS DISTINCT FROM prev.vote_count THEN 'vote_count' END,
                CASE WHEN cur.tagline IS DISTINCT FROM prev.tagline THEN 'tagline' END,
                CASE WHEN cur.overview IS DISTINCT FROM prev.overview THEN 'overview' END,
                CASE WHEN cur.keywords IS DISTINCT FROM prev.keywords THEN 'keywords' END,
                CASE WHEN cur.reviews IS DISTINCT FROM prev.reviews THEN 'reviews' END
            ], lambda x: x IS NOT NULL)) END AS changed_fields
FROM w WHERE day IS NOT NULL
