-- The answers to typed ingredient lists.
-- uses: similar_recipes
SELECT * EXCLUDE (target_id) FROM similar_recipes WHERE target_id IS NULL
