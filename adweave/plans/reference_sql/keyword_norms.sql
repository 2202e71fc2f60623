-- Euclidean norm and app count of every keyword's app-count vector.
WITH kac AS (
WITH lists AS (
    SELECT kwid, string_split(substring(applist, 2, greatest(length(applist) - 2, 0)), ',')[1:200] AS items
    FROM searches WHERE applist IS NOT NULL
), apps AS (
    SELECT kwid, unnest(items) AS app FROM lists
)
SELECT kwid, app, CAST(count(*) AS BIGINT) AS cnt FROM apps WHERE app <> '' GROUP BY kwid, app
)
SELECT kwid, CAST(count(*) AS BIGINT) AS apps, sqrt(sum(CAST(cnt AS DOUBLE) * cnt)) AS norm
FROM kac GROUP BY kwid
