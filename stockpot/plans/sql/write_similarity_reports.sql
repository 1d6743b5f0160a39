-- The report of every similarity request.
-- uses: similar_recipes, match_first_title, render_recipe_cards
SELECT request_id, concat(
    E'Recipe Similarity Results\n', E'\nTarget ' || card, coalesce(answers, E'\nNo similar recipes found.\n')
) AS report
FROM (SELECT DISTINCT request_id FROM cook_requests WHERE kind IN ('similar_title', 'similar_list'))
LEFT JOIN match_first_title USING (request_id)
LEFT JOIN render_recipe_cards USING (recipe_id)
LEFT JOIN (
    SELECT request_id,
        concat(E'\nTop ', count(*), E' Similar Recipes:\n', string_agg(E'\n' || card, '' ORDER BY place)) AS answers
    FROM similar_recipes JOIN render_recipe_cards USING (recipe_id)
    GROUP BY ALL
) USING (request_id)
