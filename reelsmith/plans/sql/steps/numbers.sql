-- Every record's numbers twice: with the column-shift repair and without it.
WITH split AS (
    SELECT *, unnest([true, false]) AS repaired,
           string_split(regexp_replace(votes, '[^0-9,]', '', 'g'), ',') AS piece
    FROM movie_feed
), matched AS (
    SELECT src_seq, repaired, repaired AND coalesce(len(piece) = 2, false) AS shifted,
           if(shifted, [rating, piece[1], piece[2], runtime], [rating, votes, runtime, gross]) AS cells
    FROM split
), readable AS (
    SELECT *, [
        if(regexp_full_match(cell, '[\s\x0b]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0b]*'), cell, NULL) FOR cell IN cells
    ] AS number
    FROM matched
)
SELECT src_seq, repaired, shifted,
       try_cast(number[1] AS DOUBLE) AS rating,
       try_cast(trunc(try_cast(number[2] AS DECIMAL(38, 18))) AS BIGINT) AS votes,
       try_cast(trunc(try_cast(number[3] AS DECIMAL(38, 18))) AS BIGINT) AS runtime,
       try_cast(number[4] AS DOUBLE) AS gross
FROM readable
