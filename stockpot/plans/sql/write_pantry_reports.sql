-- The report of every answered pantry request.
-- uses: suggest_pantry_recipes, shopping_list, top_ingredients
SELECT request_id, concat(
    E'Top 25 Most Common Ingredients:\n',
    (SELECT string_agg(concat(place, '. ', item, ' (', occurrences, E' recipes)\n'), '' ORDER BY place)
     FROM top_ingredients),
    E'\nYour Ingredients: ', array_to_string(pantry, ', '), E'\n\nSuggested Recipe: ', s.title,
    E'\nMatches ', matches, ' of your ingredients: ', array_to_string(pantry, ', '),
    E'\n\nIngredients:\n', bullets, E'\nInstructions:\n', instructions,
    E'\n\nImage: ', coalesce(image_path, 'Not found'), E'\n\n',
    if(len(needed) = 0, 'You have all the ingredients needed!',
        'Additional Ingredients Needed: ' || array_to_string(needed, ', ')),
    E'\n'
) AS report
FROM suggest_pantry_recipes s
JOIN recipes USING (recipe_id)
JOIN (
    SELECT request_id,
        string_agg(concat('- ', item, if(held, ' (you have)', ' (need to get)'), E'\n'), '' ORDER BY pos) AS bullets
    FROM shopping_list
    GROUP BY ALL
) USING (request_id)
