-- Catalog ratings against outside votes, budget and revenue, per genre and decade with totals.
WITH latest AS (
    SELECT * FROM movie_docs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, title NULLS LAST) = 1
), link AS (
    SELECT movie_id, regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS t FROM film_links
), rated AS (
    SELECT movie_id, count(rating) AS n, avg(rating) AS mean, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), movies AS (
    SELECT f.movie_id, string_split(f.genres, '|') AS parts, r.n, r.mean, r.total,
           CAST(floor(year(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d') END) / 10) * 10 AS INTEGER) AS decade,
           CASE WHEN vote_count > 0 THEN vote_average END AS vote, CASE WHEN budget > 0 THEN budget END AS budget, CASE WHEN revenue > 0 THEN revenue END AS revenue
    FROM link l JOIN latest d ON regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) = d.id JOIN films f USING (movie_id) JOIN rated r USING (movie_id)
), tagged AS (
    SELECT NULL AS genre, * FROM movies
    UNION ALL
    SELECT DISTINCT g.genre, m.* FROM movies m, unnest(m.parts) AS g(genre) WHERE g.genre NOT IN ('', '(no genres listed)')
), per_decade AS (
    SELECT genre, decade, n, mean, total, vote, budget, revenue FROM tagged WHERE decade IS NOT NULL
    UNION ALL
    SELECT genre, NULL, n, mean, total, vote, budget, revenue FROM tagged
)
SELECT genre, decade, count(*) AS n_movies, CAST(sum(n) AS BIGINT) AS n_ratings, sum(total) / sum(n) AS avg_rating,
       CASE WHEN min(vote) < max(vote) AND min(mean) FILTER (vote IS NOT NULL) < max(mean) FILTER (vote IS NOT NULL) THEN corr(vote, mean) END AS vote_corr,
       CASE WHEN min(budget) < max(budget) AND min(mean) FILTER (budget IS NOT NULL) < max(mean) FILTER (budget IS NOT NULL) THEN corr(budget, mean) END AS budget_corr,
       CASE WHEN min(revenue) < max(revenue) AND min(mean) FILTER (revenue IS NOT NULL) < max(mean) FILTER (revenue IS NOT NULL) THEN corr(revenue, mean) END AS revenue_corr
FROM per_decade GROUP BY genre, decade
