-- Per movie and normalised tag: distinct users and uses.
WITH t AS (
    SELECT movie_id, user_id,
           lower(regexp_replace(regexp_replace(tag, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS tag
    FROM tags
)
SELECT movie_id, tag, count(DISTINCT user_id) AS n_users, count(*) AS n_rows
FROM t WHERE tag <> '' GROUP BY movie_id, tag
