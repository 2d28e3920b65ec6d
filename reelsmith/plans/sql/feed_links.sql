WITH lists AS (
    SELECT src_seq, unnest(['genre', 'director', 'actor']) AS kind, unnest([genre, director, stars]) AS listed
    FROM {{clean_feed}}
), pieces AS (
    SELECT src_seq, kind, list_filter([
        regexp_replace(piece, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')
        FOR piece IN string_split_regex(listed, '[;|,]')
    ], lambda piece: piece <> '') AS piece
    FROM lists
), named AS (
    SELECT src_seq, kind, unnest(if(kind = 'actor', piece[1:20], piece)) AS name FROM pieces
)
SELECT DISTINCT src_seq, kind, name
FROM named
WHERE lower(name) <> 'nan' AND (kind = 'genre' OR lower(name) <> 'unknown')
