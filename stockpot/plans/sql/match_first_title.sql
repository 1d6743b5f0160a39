-- The first recipe whose title contains each request's term.
WITH asked AS MATERIALIZED (
    SELECT DISTINCT request_id, kind, title_term,
        lower(regexp_replace(title_term, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS term
    FROM cook_requests
    WHERE kind IN ('time', 'similar_title')
)
SELECT request_id, kind, title_term, min(recipe_id) AS recipe_id
FROM asked LEFT JOIN (SELECT recipe_id, lower(title) AS title FROM recipes) ON contains(title, term)
GROUP BY ALL
