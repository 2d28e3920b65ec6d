SELECT src_seq,
       try_cast(regexp_replace(rating, '[^0-9.-]', '', 'g') AS DOUBLE) AS rating,
       try_cast(regexp_replace(votes, '[^0-9.-]', '', 'g') AS DOUBLE) AS votes,
       try_cast(regexp_replace(runtime, '[^0-9.-]', '', 'g') AS DOUBLE) AS runtime,
       try_cast(regexp_replace(gross, '[^0-9.-]', '', 'g') AS DOUBLE) AS gross
FROM movie_feed
