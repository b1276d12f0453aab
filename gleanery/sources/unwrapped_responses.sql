-- Each listing response once, with its outcome and the markup in its envelope.
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_extract(j, 'success')::VARCHAR = 'false' THEN 'not_success'
            WHEN markup <> '' THEN 'usable'
            ELSE 'no_markup' END AS outcome
FROM (
    SELECT DISTINCT *, try_cast(body AS JSON) AS j,
           CASE WHEN json_type(j, '$.data.data') = 'VARCHAR' THEN j ->> '$.data.data'
                WHEN json_type(j, '$.data') = 'VARCHAR' THEN j ->> '$.data' END AS markup
    FROM listing_responses
)
