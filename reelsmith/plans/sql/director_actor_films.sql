SELECT DISTINCT title, year_start AS year_of_release, rating
FROM {{credited_movies}}
GROUP BY movie_id, title, year_start, rating
HAVING bool_or(kind = 'director' AND lower(name) = 'oswick tarrowby')
   AND bool_or(kind = 'actor' AND lower(name) = 'dovrin haskelmoor')
