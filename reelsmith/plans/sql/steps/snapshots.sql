WITH parsed AS (
    SELECT *, try_cast(raw_row AS JSON) AS outer_json FROM movie
), unwrapped AS (
    SELECT *, if(json_type(outer_json) = 'VARCHAR', try_cast(outer_json ->> '$' AS JSON), outer_json) AS inner_json
    FROM parsed
)
SELECT *, if(json_type(inner_json) = 'OBJECT', inner_json, NULL) AS snapshot FROM unwrapped
