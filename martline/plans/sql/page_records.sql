-- One row per user element of each good page (status 200, body a JSON object with a users array).
SELECT p.fetch_id,
       p.url,
       CAST(g.i AS INTEGER) AS pos,
       TRY_CAST(json_extract(p.body, '$.users[' || g.i || '].id') AS BIGINT) AS id,
       json_extract_string(p.body, '$.users[' || g.i || '].firstName') AS first_name,
       json_extract_string(p.body, '$.users[' || g.i || '].lastName') AS last_name
FROM user_pages p,
     LATERAL (
       SELECT unnest(range(CASE WHEN p.status = 200 AND json_valid(p.body)
                                     AND json_type(CASE WHEN json_valid(p.body) THEN p.body END, '$.users') = 'ARRAY'
                                THEN CAST(json_array_length(CASE WHEN json_valid(p.body) THEN p.body END, '$.users') AS BIGINT)
                                ELSE 0 END)) AS i
     ) g
