WITH casts AS (
    SELECT movie_id, list_filter([
        regexp_replace(piece, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')
        FOR piece IN string_split_regex(stars, '[;|,]')
    ], lambda piece: piece <> '')[1:20] AS listed
    FROM {{snapshot_fields}}
)
SELECT movie_id, actor_id, coalesce(l.billing_order, list_position(listed, name))::SMALLINT AS billing_order,
       l.billing_order IS NULL AND list_position(listed, name) IS NOT NULL AS was_filled
FROM movie_actor l
LEFT JOIN actor USING (actor_id)
LEFT JOIN casts USING (movie_id)
