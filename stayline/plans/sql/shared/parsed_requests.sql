-- Each scoring request once, with its list of JSON records; null if the payload is malformed.
WITH requests AS (
    SELECT DISTINCT request_id, caller, sent_at, endpoint, CASE WHEN json_valid(payload) THEN payload END::JSON AS body
    FROM score_requests WHERE endpoint IN ('/predict', '/predict/batch')
), listed AS (
    SELECT *, CASE WHEN endpoint = '/predict' THEN [body]
                   WHEN json_type(body, '$.customers') = 'ARRAY' THEN json_extract(body, '$.customers[*]') END AS items
    FROM requests
)
SELECT request_id, caller, sent_at, endpoint,
    CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN items END AS items
FROM listed
