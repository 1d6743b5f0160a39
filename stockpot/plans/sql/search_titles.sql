-- The recipes whose title contains each dish keyword.
SELECT term, recipe_id, title
FROM unnest(['turkey', 'pork', 'shrimp', 'chicken', 'beef', 'salad', 'soup', 'pasta', 'dessert', 'bread']) terms(term)
JOIN recipes ON contains(lower(title), term)
