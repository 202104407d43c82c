-- Ids changed per feed day with the number of page elements listing them.
SELECT feed_day, e.id AS id, count(*) AS n
FROM (SELECT feed_day, unnest(results) AS e FROM change_feed)
WHERE e.id IS NOT NULL GROUP BY feed_day, e.id
