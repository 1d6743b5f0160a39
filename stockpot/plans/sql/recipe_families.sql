-- Each recipe's family: everything that it reaches through similar pairs.
-- uses: ingredient_jaccard
WITH RECURSIVE links AS (
    SELECT left_id AS here, right_id AS there FROM ingredient_jaccard
    UNION ALL SELECT right_id, left_id FROM ingredient_jaccard
), reached(recipe_id, relative_id) AS (
    SELECT recipe_id, recipe_id FROM recipes
    UNION SELECT recipe_id, there FROM reached JOIN links ON here = relative_id
)
SELECT recipe_id, min(relative_id) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
