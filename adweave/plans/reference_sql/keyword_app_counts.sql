-- Occurrences of each app in the first 200 items of a keyword's crawls.
WITH lists AS (
    SELECT kwid, string_split(substring(applist, 2, greatest(length(applist) - 2, 0)), ',')[1:200] AS items
    FROM searches WHERE applist IS NOT NULL
), apps AS (
    SELECT kwid, unnest(items) AS app FROM lists
)
SELECT kwid, app, CAST(count(*) AS BIGINT) AS cnt FROM apps WHERE app <> '' GROUP BY kwid, app
