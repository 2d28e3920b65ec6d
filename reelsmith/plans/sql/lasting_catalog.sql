WITH merged AS MATERIALIZED (SELECT coalesce(stored_id, movie_key) AS movie_id, * FROM {{merged_movies}}),
stages (stage) AS (VALUES ('before'), ('after')),
movies AS (
    SELECT 'before' AS stage, movie_id, title, year_start, rating, gross FROM movie
    UNION ALL SELECT 'after', movie_id, title, year_start, rating, gross FROM merged
),
new_links AS MATERIALIZED (
    SELECT kind, movie_id, name FROM merged JOIN {{fed_links}} USING (movie_key)
    EXCEPT SELECT kind, movie_id, name FROM {{valid_links}}
),
linked AS MATERIALIZED (
    FROM (SELECT stage, kind, movie_id, name FROM stages, {{valid_links}} UNION ALL SELECT 'after', * FROM new_links)
    JOIN movies USING (stage, movie_id)
),
keys AS (
    SELECT stage, 'movie' AS label FROM movies
    UNION ALL SELECT stage, kind FROM stages, {{entities}}
    UNION ALL SELECT stage, 'movie_' || kind FROM stages, (SELECT DISTINCT * FROM {{links}})
    UNION ALL SELECT 'after', 'movie_' || kind FROM new_links
    UNION ALL SELECT 'after', kind FROM (SELECT kind, name FROM new_links EXCEPT SELECT kind, name FROM {{entities}})
),
reports (stage, report, label, year_of_release, rating, amount) AS (
    SELECT stage, 'table_keys', label, NULL::INTEGER, NULL::DOUBLE,
           (SELECT count(*) FROM keys k WHERE k.stage = s.stage AND k.label = t.label)
    FROM stages s, unnest(['movie', 'genre', 'director', 'actor', 'movie_genre', 'movie_director', 'movie_actor']) t(label)
    UNION ALL
    SELECT stage, 'unique_titles', 'unique_titles_count', NULL, NULL, count(DISTINCT title)
    FROM stages LEFT JOIN movies USING (stage) GROUP BY stage
    UNION ALL
    SELECT stage, 'films_with_actor', title, year_start, rating, NULL
    FROM linked WHERE kind = 'actor' AND lower(name) = 'marwen quillory'
    UNION ALL
    SELECT stage, 'director_total_gross', name, NULL, NULL, sum(gross)
    FROM linked WHERE kind = 'director' GROUP BY stage, name
    UNION ALL
    SELECT stage, 'top_comedies_by_gross', title, year_start, rating, gross
    FROM linked WHERE kind = 'genre' AND lower(name) = 'comedy'
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY gross DESC, title, year_start, movie_id) <= 5
    UNION ALL
    SELECT DISTINCT stage, 'director_actor_films', title, year_start, rating, NULL
    FROM linked SEMI JOIN (FROM linked WHERE kind = 'actor' AND lower(name) = 'dovrin haskelmoor') USING (stage, movie_id)
    WHERE kind = 'director' AND lower(name) = 'oswick tarrowby'
)
SELECT * REPLACE (amount::DECIMAL(24, 2) AS amount) FROM reports
