WITH fed AS (
    SELECT kind, name, count(*) AS feed_rows FROM {{feed_links}} JOIN {{accepted_rows}} USING (src_seq) GROUP BY ALL
)
SELECT kind, name, stored.entity_id AS stored_id,
       coalesce(stored.entity_id, md5(kind || chr(31) || name)) AS entity_id, coalesce(feed_rows, 0) AS feed_rows
FROM {{entities}} stored
FULL JOIN fed USING (kind, name)
