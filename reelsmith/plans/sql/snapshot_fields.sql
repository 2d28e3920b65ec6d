SELECT movie_id,
       CASE WHEN snapshot IS NULL THEN 'absent' WHEN json_type(outer_json) = 'OBJECT' THEN 'object' ELSE 'string' END AS form,
       if(json_type(snapshot, '/votes') LIKE '%BIGINT', try_cast(snapshot ->> '/votes' AS BIGINT), NULL) AS votes,
       if(json_type(snapshot, '/one-line') = 'VARCHAR', snapshot ->> '/one-line', NULL) AS synopsis,
       if(json_type(snapshot, '/director') = 'VARCHAR', snapshot ->> '/director', NULL) AS director,
       if(json_type(snapshot, '/stars') = 'VARCHAR', snapshot ->> '/stars', NULL) AS stars
FROM {{snapshots}}
