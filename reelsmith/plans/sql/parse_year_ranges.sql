WITH pieces AS (
    SELECT src_seq, string_split_regex(regexp_extract(year_text, '\(([^)\n]*)\)', 1), '[–-]') AS piece
    FROM movie_feed
), years AS (
    SELECT src_seq, [
        CASE WHEN regexp_full_match(year, '[\s\x0b]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0b]*')
             THEN try_cast(trunc(try_cast(year AS DECIMAL(38, 18))) AS BIGINT) END
        FOR year IN [piece[1], regexp_replace(piece[2], '[\s\x0b\x1c-\x1f\x85\p{Z}]', '', 'g')]
    ] AS year
    FROM pieces
)
SELECT src_seq, year[1] AS year_start, year[2] AS year_end FROM years
