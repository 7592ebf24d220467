WITH judged AS (
    SELECT person_id, movie_id, characters, CASE
        WHEN coalesce(characters, '') IN ('', '\N') THEN 'missing'
        WHEN NOT json_valid(characters) OR regexp_matches(characters, ',\s*\]\s*$') THEN 'malformed'
        WHEN json_type(characters) <> 'ARRAY' THEN 'malformed'
        WHEN list_has_all(['VARCHAR', 'NULL'], json_type(characters, '$[*]')) THEN 'decoded'
        ELSE 'malformed'
    END AS status
    FROM view_credits WHERE rel_type = 'ACTED_IN'
)
SELECT person_id, movie_id, CASE status
    WHEN 'decoded' THEN list_filter(json_extract_string(characters, '$[*]'), lambda role: role IS NOT NULL)
    WHEN 'malformed' THEN [characters]
END AS roles, status
FROM judged
