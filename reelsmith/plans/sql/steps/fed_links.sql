SELECT DISTINCT movie_key, kind, name FROM {{accepted_rows}} JOIN {{feed_links}} USING (src_seq)
