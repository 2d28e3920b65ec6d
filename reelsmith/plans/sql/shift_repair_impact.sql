WITH accepted AS (
    SELECT src_seq, repaired, lower(title) AS folded, year_start,
           try_cast(coalesce(n.gross, 0)::VARCHAR AS DECIMAL(38, 2)) AS cents
    FROM {{clean_feed}} c
    JOIN {{numbers}} n USING (src_seq)
    WHERE greatest(year_start, year_end, n.runtime) <= 2147483647 AND coalesce(n.runtime, 0) >= -2147483648
      AND abs(cents) < 1000000000000
), amounts AS (
    SELECT *, arg_max(cents, src_seq) OVER (PARTITION BY repaired, folded, year_start) AS gross FROM accepted
), credited AS (
    SELECT DISTINCT repaired, folded, year_start, name, gross
    FROM amounts JOIN {{feed_links}} USING (src_seq)
    WHERE kind = 'director'
)
SELECT name AS director_name,
       (sum(gross) FILTER (repaired))::DECIMAL(24, 2) AS gross_with_repair,
       (sum(gross) FILTER (NOT repaired))::DECIMAL(24, 2) AS gross_without_repair,
       sum(if(repaired, gross, -gross))::DECIMAL(25, 2) AS gross_change
FROM credited
GROUP BY name
