SELECT count(*) AS distinct_titles,
       count(*) FILTER (coalesce(title, '') = '') AS missing_titles,
       (SELECT count(*) FROM movie_genre) AS genre_mappings
FROM movie
