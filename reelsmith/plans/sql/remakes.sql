WITH dated AS (
    SELECT movie_id, title, lower(title) AS folded, year_start, if(isnan(rating), NULL, rating) AS rating
    FROM movie
    WHERE year_start > 0 AND lower(title) NOT IN ('', 'nan')
)
SELECT later.movie_id, later.title, later.year_start, earlier.movie_id AS previous_id,
       earlier.year_start AS previous_year, later.rating, earlier.rating AS previous_rating
FROM dated later
JOIN dated earlier ON earlier.folded = later.folded AND earlier.year_start < later.year_start
QUALIFY row_number() OVER (PARTITION BY later.movie_id ORDER BY earlier.year_start DESC, earlier.movie_id) = 1
