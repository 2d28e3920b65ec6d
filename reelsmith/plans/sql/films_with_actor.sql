SELECT title, year_start AS year_of_release, rating
FROM {{credited_movies}}
WHERE kind = 'actor' AND lower(name) = 'marwen quillory'
