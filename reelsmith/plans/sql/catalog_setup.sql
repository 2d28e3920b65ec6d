SELECT * FROM (
    SELECT 'movie', 'movie_id', 1, 'string', count(*), count(movie_id) FROM movie
    UNION ALL SELECT 'movie', 'title', 2, 'string', count(*), count(title) FROM movie
    UNION ALL SELECT 'movie', 'year_start', 3, 'int', count(*), count(year_start) FROM movie
    UNION ALL SELECT 'movie', 'year_end', 4, 'int', count(*), count(year_end) FROM movie
    UNION ALL SELECT 'movie', 'rating', 5, 'double', count(*), count(rating) FROM movie
    UNION ALL SELECT 'movie', 'gross', 6, 'decimal(14,2)', count(*), count(gross) FROM movie
    UNION ALL SELECT 'movie', 'runtime_min', 7, 'int', count(*), count(runtime_min) FROM movie
    UNION ALL SELECT 'movie', 'description', 8, 'string', count(*), count(description) FROM movie
    UNION ALL SELECT 'movie', 'raw_row', 9, 'string', count(*), count(raw_row) FROM movie
    UNION ALL SELECT 'movie', 'created_at', 10, 'timestamp_ntz', count(*), count(created_at) FROM movie
    UNION ALL SELECT 'genre', 'genre_id', 1, 'string', count(*), count(genre_id) FROM genre
    UNION ALL SELECT 'genre', 'name', 2, 'string', count(*), count(name) FROM genre
    UNION ALL SELECT 'director', 'director_id', 1, 'string', count(*), count(director_id) FROM director
    UNION ALL SELECT 'director', 'name', 2, 'string', count(*), count(name) FROM director
    UNION ALL SELECT 'actor', 'actor_id', 1, 'string', count(*), count(actor_id) FROM actor
    UNION ALL SELECT 'actor', 'name', 2, 'string', count(*), count(name) FROM actor
    UNION ALL SELECT 'movie_genre', 'movie_id', 1, 'string', count(*), count(movie_id) FROM movie_genre
    UNION ALL SELECT 'movie_genre', 'genre_id', 2, 'string', count(*), count(genre_id) FROM movie_genre
    UNION ALL SELECT 'movie_director', 'movie_id', 1, 'string', count(*), count(movie_id) FROM movie_director
    UNION ALL SELECT 'movie_director', 'director_id', 2, 'string', count(*), count(director_id) FROM movie_director
    UNION ALL SELECT 'movie_actor', 'movie_id', 1, 'string', count(*), count(movie_id) FROM movie_actor
    UNION ALL SELECT 'movie_actor', 'actor_id', 2, 'string', count(*), count(actor_id) FROM movie_actor
    UNION ALL SELECT 'movie_actor', 'billing_order', 3, 'smallint', count(*), count(billing_order) FROM movie_actor
) AS inventory (table_name, column_name, ordinal, data_type, row_count, filled_count)
