WITH kinds (kind) AS (VALUES ('genre'), ('director'), ('actor')), e AS {{entities}}, l AS {{valid_links}},
per_movie AS (SELECT kind, movie_id, count(*) AS links FROM l GROUP BY ALL)
SELECT kind,
       (SELECT count(*) FROM e WHERE e.kind = k.kind) AS entity_count,
       (SELECT count(DISTINCT lower(name)) FROM e WHERE e.kind = k.kind) AS folded_name_count,
       (SELECT count(*) FROM e ANTI JOIN l USING (kind, entity_id) WHERE e.kind = k.kind) AS unused_count,
       (SELECT count(*) FROM l WHERE l.kind = k.kind) AS link_count,
       (SELECT count(*) FROM movie) - (SELECT count(*) FROM per_movie p WHERE p.kind = k.kind) AS unlinked_movie_count,
       (SELECT coalesce(max(links), 0) FROM per_movie p WHERE p.kind = k.kind) AS max_links_per_movie
FROM kinds k
