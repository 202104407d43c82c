-- Per changeset day: rows, rows without id, distinct ids, arrival, fields NULL in every row.
SELECT day, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
       count(DISTINCT id) AS distinct_ids, CAST(max(landed_at) AS TIMESTAMP) AS landed_at,
       list_sort(list_filter([
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(title) FILTER (WHERE id IS NOT NULL) = 0 THEN 'title' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(original_language) FILTER (WHERE id IS NOT NULL) = 0 THEN 'original_language' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(status) FILTER (WHERE id IS NOT NULL) = 0 THEN 'status' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(release_date) FILTER (WHERE id IS NOT NULL) = 0 THEN 'release_date' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(budget) FILTER (WHERE id IS NOT NULL) = 0 THEN 'budget' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(revenue) FILTER (WHERE id IS NOT NULL) = 0 THEN 'revenue' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(runtime) FILTER (WHERE id IS NOT NULL) = 0 THEN 'runtime' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(popularity) FILTER (WHERE id IS NOT NULL) = 0 THEN 'popularity' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(vote_average) FILTER (WHERE id IS NOT NULL) = 0 THEN 'vote_average' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(vote_count) FILTER (WHERE id IS NOT NULL) = 0 THEN 'vote_count' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(tagline) FILTER (WHERE id IS NOT NULL) = 0 THEN 'tagline' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(overview) FILTER (WHERE id IS NOT NULL) = 0 THEN 'overview' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(keywords) FILTER (WHERE id IS NOT NULL) = 0 THEN 'keywords' END,
        CASE WHEN count(*) FILTER (WHERE id IS NOT NULL) > 0 AND count(reviews) FILTER (WHERE id IS NOT NULL) = 0 THEN 'reviews' END
       ], lambda x: x IS NOT NULL)) AS empty_fields
FROM doc_changes GROUP BY day
