-- The ranking once all recipes have arrived.
-- uses: top_ingredients
SELECT * FROM top_ingredients
