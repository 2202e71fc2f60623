-- One weight per clicked id from the valid lines of the cov files.
WITH parts AS (
    SELECT regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t]+') AS p
    FROM conversions
    WHERE starts_with(regexp_extract(src_file, '[^/]*$', 0), 'cov')
), valid AS (
    SELECT p[1] AS cid, len(p) = 2 AS is_lag,
           CASE WHEN len(p) = 2 THEN
               CASE WHEN TRY_CAST(p[2] AS DOUBLE) < 86400 THEN 10
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 132800 THEN 6
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 259200 THEN 4
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 604800 THEN 2 ELSE 1 END END AS weight
    FROM parts
    WHERE (len(p) = 1 AND p[1] <> '') OR (len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+'))
)
SELECT cid, CAST(coalesce(max(weight), 1) AS INTEGER) AS weight,
       CAST(sum(CASE WHEN is_lag THEN 1 ELSE 0 END) AS BIGINT) AS lag_lines,
       CAST(sum(CASE WHEN is_lag THEN 0 ELSE 1 END) AS BIGINT) AS plain_lines
FROM valid GROUP BY cid
