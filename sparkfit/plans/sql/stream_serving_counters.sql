-- Requests, predictions and errors by hour, once all requests have arrived.
WITH documents AS (
    SELECT DISTINCT request_id, route, sent_at, IF(json_valid(body), body, NULL) AS document
    FROM predict_requests
), fields AS (
    SELECT *, json_extract(document, IF(route = '/predict', '$.features', '$.batch')) AS field,
           IF(route = '/predict', [field], json_extract(field, '$[*]')) AS lists
    FROM documents
), checked AS (
    SELECT request_id, sent_at, CASE
        WHEN route NOT IN ('/predict', '/batch_predict') THEN 'bad_route'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(field), 'NULL') = 'NULL' THEN 'missing_field'
        WHEN json_type(field) <> 'ARRAY' OR list_bool_or([
            json_type(list) <> 'ARRAY' OR list_bool_or([
                json_type(entry) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                OR NOT isfinite(TRY_CAST(entry AS DOUBLE))
                FOR entry IN json_extract(list, '$[*]')
            ]) FOR list IN lists
        ]) THEN 'bad_type'
        WHEN len(lists) = 0 OR list_bool_or([json_array_length(list) <> 20 FOR list IN lists])
        THEN 'bad_size'
        ELSE 'ok' END AS status,
        IF(status = 'ok', len(lists), 0)::INT AS vectors
    FROM fields
)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS requests_total,
       sum(vectors)::BIGINT AS predictions_total, count(*) FILTER (status <> 'ok') AS errors_total
FROM checked
GROUP BY hour_start
