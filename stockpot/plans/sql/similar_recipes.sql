-- The three most similar recipes for every similarity request, found by ranking all of them.
-- uses: match_first_title, typed_entries, recipe_items, resolve_image_paths
WITH targets AS (
    SELECT request_id, recipe_id AS target_id, lower(title) AS target_title
    FROM match_first_title JOIN recipes USING (recipe_id)
    WHERE kind = 'similar_title'
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS wanted_size
    FROM (
        SELECT request_id, item FROM targets JOIN recipe_items ON recipe_id = target_id
        UNION SELECT request_id, item FROM typed_entries WHERE kind = 'similar_list' AND item != ''
    )
), scores AS (
    SELECT request_id, recipe_id, count(*) / (size + wanted_size - count(*)) AS score
    FROM wanted JOIN recipe_items USING (item)
    GROUP BY request_id, recipe_id, size, wanted_size
), ranked AS (
    SELECT request_id, target_id, recipe_id, title, coalesce(score, 0) AS similarity,
        (row_number() OVER (PARTITION BY request_id ORDER BY coalesce(score, 0) DESC, recipe_id))::INT AS place
    FROM (SELECT DISTINCT request_id FROM wanted) FULL JOIN targets USING (request_id)
    JOIN recipes ON title IS NOT NULL AND lower(title) IS DISTINCT FROM target_title
    LEFT JOIN scores USING (request_id, recipe_id)
    QUALIFY place <= 3
)
SELECT request_id, place, target_id, recipe_id, title, similarity, image_path
FROM ranked JOIN resolve_image_paths USING (recipe_id)
