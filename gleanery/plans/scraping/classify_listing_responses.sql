SELECT response_id, outcome,
       if(outcome = 'usable', if(json_type(j, 'data') = 'OBJECT', 'nested', 'flat'), NULL) AS shape,
       if(outcome = 'usable', length(markup), NULL)::INTEGER AS markup_length,
       if(outcome = 'usable' AND json_type(j, '$.data.paginated.next') LIKE '%BIGINT',
          try_cast(j ->> '$.data.paginated.next' AS INTEGER), NULL) AS next_page
FROM ({{unwrapped_responses}})
