-- Each recipe's items in order, without leading measures and preparation notes.
WITH pieces AS (
    SELECT recipe_id, unnest(list) AS piece, generate_subscripts(list, 1) AS piece_no
    FROM (SELECT recipe_id, string_split(regexp_replace(ingredients, '[''"]', '', 'g'), ',') AS list FROM recipes)
), unmeasured AS (
    SELECT recipe_id, piece_no, regexp_replace(
        lower(regexp_replace(piece, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')),
        '^[0-9]+(/[0-9]+)?[\t-\r\x1c-\x20\x85\p{Z}]*'
            || '(teaspoon|tablespoon|cup|ounce|oz|lb|pound|clove|large|small|medium)',
        ''
    ) AS piece
    FROM pieces
)
SELECT recipe_id, (row_number() OVER (PARTITION BY recipe_id ORDER BY piece_no))::INT AS pos,
    regexp_replace(piece, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS item
FROM unmeasured
WHERE item NOT IN (
    '', 'chopped', 'coarsely chopped', 'cored', 'crushed', 'diced', 'divided', 'finely chopped', 'freshly ground',
    'grated', 'ground', 'halved', 'melted', 'minced', 'peeled', 'plus more', 'room temperature', 'sliced', 'smashed',
    'thinly sliced', 'trimmed'
)
