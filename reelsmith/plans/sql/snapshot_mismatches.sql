WITH fields AS (
    SELECT *, if(json_type(snapshot, '/movies') = 'VARCHAR', snapshot ->> '/movies', NULL) AS kept_title, [
        if(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value::VARCHAR, NULL)
        FOR value IN json_extract(snapshot, ['/start_year', '/runtime', '/rating', '/gross'])
    ] AS number
    FROM {{snapshots}}
    WHERE snapshot IS NOT NULL
), compared AS (
    SELECT movie_id, unnest(['title', 'year_start', 'runtime_min', 'rating', 'gross']) AS field_name, unnest([
        lower(title) IS DISTINCT FROM lower(kept_title),
        year_start IS DISTINCT FROM number[1]::DOUBLE,
        runtime_min IS DISTINCT FROM number[2]::DOUBLE,
        if(isnan(rating), NULL, rating) IS DISTINCT FROM number[3]::DOUBLE,
        if(gross IS NULL, number[4] IS NOT NULL, gross IS DISTINCT FROM try_cast(number[4] AS DECIMAL(38, 2)))
    ]) AS differs
    FROM fields
)
SELECT movie_id, field_name FROM compared WHERE differs
