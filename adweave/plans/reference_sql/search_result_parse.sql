-- Ranked keyword/app rows of every crawl, first 200 positions, empty apps dropped.
WITH lists AS (
    SELECT kwid, crawled_at,
           string_split(substring(applist, 2, greatest(length(applist) - 2, 0)), ',')[1:200] AS items
    FROM searches WHERE applist IS NOT NULL
), apps AS (
    SELECT kwid, crawled_at, unnest(items) AS app, unnest(range(1, len(items) + 1)) AS position FROM lists
)
SELECT kwid, crawled_at, CAST(position AS INTEGER) AS position, app FROM apps WHERE app <> ''
