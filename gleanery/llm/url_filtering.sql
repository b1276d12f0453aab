-- Every capture against every interval of the dated list.
WITH parts AS (
    SELECT url, regexp_extract(
        url, '^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)',
        ['host', 'path']) AS found
    FROM (SELECT url FROM captures UNION SELECT pattern FROM url_list)
), addresses AS (
    SELECT url, trim(lower(found.host), '.') AS host, rtrim(regexp_replace(found.path, '/+', '/', 'g'), '/') AS path
    FROM parts WHERE host <> ''
), changes AS (
    SELECT * FROM url_list JOIN addresses ON url = pattern
    WHERE effective_at IS NOT NULL AND action IN ('remove', 'allow', 'block')
    QUALIFY row_number() OVER (
        PARTITION BY host, path, effective_at
        ORDER BY list_position(['block', 'allow', 'remove'], action), expires_at DESC NULLS FIRST, category DESC
    ) = 1
), intervals AS (
    SELECT host, path, action, category, effective_at AS valid_from,
           least(expires_at, lead(effective_at) OVER (PARTITION BY host, path ORDER BY effective_at)) AS valid_to
    FROM changes
    QUALIFY action <> 'remove'
)
SELECT c.* EXCLUDE (capture), coalesce(action = 'block', false) AS blocked, i.host || i.path AS rule, action, category,
       valid_from, valid_to
FROM (SELECT *, row_number() OVER () AS capture FROM captures) c
LEFT JOIN addresses a ON a.url = c.url
LEFT JOIN intervals i
       ON ends_with('.' || a.host, '.' || i.host) AND starts_with(a.path || '/', i.path || '/')
      AND fetched_at >= valid_from AND coalesce(fetched_at < valid_to, true)
QUALIFY row_number() OVER (PARTITION BY capture ORDER BY length(i.host) DESC, length(i.path) DESC) = 1
