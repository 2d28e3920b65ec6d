WITH series AS (
    SELECT year_start, year_end, unnest(range(year_start, year_end + 1)) AS year
    FROM movie
    WHERE 1880 <= year_start AND year_start <= year_end AND year_end <= 2100
), years AS (
    SELECT unnest(range(min(year), max(year) + 1)) AS year FROM series
)
SELECT year::INTEGER AS calendar_year, count(year_start) AS running_count,
       count(*) FILTER (year_start = year) AS started_count, count(*) FILTER (year_end = year) AS ended_count
FROM years
LEFT JOIN series USING (year)
GROUP BY year
