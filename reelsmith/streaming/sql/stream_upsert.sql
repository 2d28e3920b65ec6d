SELECT * FROM {{upsert_feed}}
