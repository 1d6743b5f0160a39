-- The answers once all requests have arrived.
-- uses: suggest_pantry_recipes
SELECT DISTINCT request_id, requested_at, status, recipe_id, matches, missing
FROM suggest_pantry_recipes JOIN cook_requests USING (request_id)
