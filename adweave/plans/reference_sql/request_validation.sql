-- Cleaned parameters and early status code (103 weight, 101 arguments) of every request.
WITH r AS (
    SELECT request_id, keyword, method,
           regexp_replace(weight, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS wtxt
    FROM expansion_requests
), v AS (
    SELECT request_id, keyword, method,
           CASE WHEN regexp_full_match(wtxt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(wtxt AS DOUBLE) END AS weight_value
    FROM r
)
SELECT request_id,
       regexp_replace(regexp_replace(keyword, '^[\r\n]+|[\r\n]+$', '', 'g'), '[\[\]]', '', 'g') AS keyword_clean,
       weight_value, method,
       CAST(CASE WHEN weight_value IS NULL OR weight_value < 0 OR weight_value > 1 THEN 103
                 WHEN keyword IS NULL THEN 101 END AS INTEGER) AS precheck
FROM v
