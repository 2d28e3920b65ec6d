WITH collapsed AS (
    SELECT src_seq, regexp_replace(stars, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS credits FROM movie_feed
)
SELECT src_seq,
       CASE WHEN regexp_matches(credits, '(?i)director:')
            THEN trim(regexp_replace(regexp_extract(credits, '(?i)director:(.*)', 1), '(?i)\|? ?stars:.*', ''))
            ELSE 'Unknown' END AS director,
       CASE WHEN regexp_matches(credits, '(?i)stars:')
            THEN trim(regexp_extract(credits, '(?i)stars:(.*)', 1))
            ELSE 'Unknown' END AS stars
FROM collapsed
