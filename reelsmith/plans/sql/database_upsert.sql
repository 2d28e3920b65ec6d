SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM {{upsert_feed}}
