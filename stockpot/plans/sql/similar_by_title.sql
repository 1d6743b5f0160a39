-- The answers to searches by title.
-- uses: similar_recipes
SELECT * FROM similar_recipes WHERE target_id IS NOT NULL
