-- Each recipe's steps and minutes.
WITH parsed AS (
    SELECT recipe_id, difficulty,
        len([piece FOR piece IN string_split(coalesce(instructions, ''), '.')
             IF regexp_matches(piece, '[^\t-\r\x1c-\x20\x85\p{Z}]')])::INT AS step_count,
        [if(length(regexp_extract(phrase, '[0-9]+')) > 12, NULL,
            TRY_CAST(regexp_extract(phrase, '[0-9]+') AS BIGINT) * if(phrase LIKE '%hour', 60, 1))
         FOR phrase IN regexp_extract_all(
             lower(coalesce(instructions, '')), '[0-9]+[\t-\r\x1c-\x20\x85\p{Z}]*(minute|hour)')] AS minutes
    FROM recipes
)
SELECT recipe_id, step_count, greatest(5, 2 * step_count)::BIGINT AS prep_minutes,
    if(list_count(minutes) = len(minutes), coalesce(list_sum(minutes), 0), NULL)::BIGINT AS cook_minutes,
    prep_minutes + cook_minutes
        + CASE lower(difficulty) WHEN 'medium' THEN 20 WHEN 'hard' THEN 30 ELSE 10 END AS total_minutes
FROM parsed
