-- Every entry of every request, trimmed and lowercased.
SELECT request_id, kind, generate_subscripts(entries, 1)::INT AS pos,
    lower(regexp_replace(unnest(entries), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS item
FROM (SELECT DISTINCT request_id, kind, entries FROM cook_requests)
