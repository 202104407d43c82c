-- Union merge: snapshot rows whose id did not change, plus every change row, duplicates once.
WITH cur AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews FROM movie_docs WHERE id IS NOT NULL
), chg AS (
    SELECT id, title, original_language, status, release_date, budget, revenue, runtime, popularity, vote_average, vote_count, tagline, overview, keywords, reviews FROM doc_changes WHERE id IS NOT NULL
)
SELECT * FROM cur WHERE id NOT IN (SELECT id FROM chg)
UNION
SELECT * FROM chg
