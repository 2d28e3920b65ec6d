SELECT *, try_cast(gross::VARCHAR AS DECIMAL(38, 2)) AS cents,
       CASE WHEN try_cast(year_start AS INTEGER) IS NULL THEN 'year_start'
            WHEN try_cast(year_end AS INTEGER) IS NULL THEN 'year_end'
            WHEN try_cast(runtime AS INTEGER) IS NULL THEN 'runtime'
            WHEN cents IS NULL OR abs(cents) >= 1000000000000 THEN 'gross' END AS reason
FROM {{clean_feed}}
