SELECT src_seq, shifted, rating, votes, coalesce(runtime, 0) AS runtime, coalesce(gross, 0) AS gross
FROM {{numbers}}
WHERE repaired
