SELECT src_seq, md5(concat_ws(chr(31), 'movie', lower(title), year_start)) AS movie_key, title,
       year_start::INTEGER AS year_start, year_end::INTEGER AS year_end,
       rating, cents::DECIMAL(14, 2) AS gross, runtime::INTEGER AS runtime_min
FROM {{judged_rows}}
WHERE reason IS NULL
