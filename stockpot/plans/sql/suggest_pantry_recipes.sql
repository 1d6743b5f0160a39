-- The best recipe for each pantry, found by trying all of them.
-- uses: validate_pantries, recipe_items, resolve_image_paths
WITH accepted AS (
    SELECT * FROM validate_pantries WHERE status = 'accepted'
), pantries AS (
    SELECT request_id, coalesce(list(item ORDER BY pos) FILTER (item IS NOT NULL), []) AS pantry
    FROM (SELECT DISTINCT request_id FROM cook_requests WHERE kind = 'pantry') LEFT JOIN accepted USING (request_id)
    GROUP BY ALL
), best AS (
    SELECT request_id, recipe_id, count(*)::INT AS matches, (size - count(*))::INT AS missing
    FROM accepted JOIN recipe_items USING (item)
    WHERE request_id IN (SELECT request_id FROM pantries WHERE len(pantry) = 4)
    GROUP BY request_id, recipe_id, size
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matches DESC, missing, recipe_id) = 1
)
SELECT request_id, pantry, if(len(pantry) = 4, 'ok', 'incomplete') AS status, recipe_id, title, matches, missing,
    [item FOR item IN items IF NOT list_contains(pantry, item)] AS needed, image_path
FROM pantries
LEFT JOIN best USING (request_id)
LEFT JOIN recipes USING (recipe_id)
LEFT JOIN resolve_image_paths USING (recipe_id)
LEFT JOIN (SELECT recipe_id, list(item ORDER BY item) AS items FROM recipe_items GROUP BY ALL) USING (recipe_id)
