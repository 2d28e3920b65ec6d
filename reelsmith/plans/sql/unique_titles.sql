SELECT count(*) AS unique_titles_count FROM (SELECT title FROM movie GROUP BY title)
