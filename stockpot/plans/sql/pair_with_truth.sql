-- Each generation of a known recipe, with the true text.
-- uses: distinct_generations
SELECT generation_id, run_id, recipe_id, coalesce(text, '') AS generated_text,
    concat('TITLE: ', title, E'\nINGREDIENTS: ', ingredients, E'\nINSTRUCTIONS: ', instructions) AS true_text
FROM distinct_generations JOIN recipes USING (recipe_id)
