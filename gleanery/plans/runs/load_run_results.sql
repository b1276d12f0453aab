WITH calls AS ({{parsed_calls}}), entries AS (
    SELECT call_id, city, state, unnest(list) AS entry, generate_subscripts(list, 1)::INTEGER AS entry_no
    FROM (SELECT *, json_extract(result, '$.restaurants[*]') AS list FROM calls WHERE succeeded)
)
SELECT call_id, entry_no, 'venue' AS kind, city, state,
       if(json_type(entry, 'venue_id') = 'VARCHAR', entry ->> 'venue_id', NULL) AS venue_id,
       if(json_type(entry, 'name') = 'VARCHAR', entry ->> 'name', NULL) AS name,
       if(json_type(entry, 'type') = 'VARCHAR', entry ->> 'type', NULL) AS type,
       try_cast(json_extract(entry, 'rating')::VARCHAR AS DOUBLE) AS rating,
       if(json_type(entry, 'review_count') LIKE '%BIGINT', try_cast(entry ->> 'review_count' AS INTEGER), NULL)
           AS review_count,
       if(json_type(entry, 'cuisine_tags') = 'ARRAY',
          [if(json_type(tag) = 'VARCHAR', tag ->> '$', NULL) FOR tag IN json_extract(entry, '$.cuisine_tags[*]')], NULL)
           AS cuisine_tags
FROM entries WHERE json_type(entry, 'error') IS DISTINCT FROM 'VARCHAR'
UNION ALL BY NAME
SELECT call_id, entry_no, 'bad_entry' AS kind, city, state, entry ->> 'error' AS error
FROM entries WHERE json_type(entry, 'error') = 'VARCHAR'
UNION ALL BY NAME
SELECT call_id, 0 AS entry_no, 'failed_call' AS kind, city, state, error FROM calls WHERE NOT succeeded
