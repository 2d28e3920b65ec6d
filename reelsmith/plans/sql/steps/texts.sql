WITH stripped AS (
    SELECT src_seq, [
        coalesce(regexp_replace(cell, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 'nan')
        FOR cell IN [movies, replace(genre, chr(10), ''), replace(one_line, chr(10), ' ')]
    ] AS cell
    FROM movie_feed
)
SELECT src_seq, cell[1] AS title, cell[2] AS genre, cell[3] AS synopsis FROM stripped
