-- For every app, the sorted distinct keywords whose cut results list it.
WITH kac AS (
WITH lists AS (
    SELECT kwid, string_split(substring(applist, 2, greatest(length(applist) - 2, 0)), ',')[1:200] AS items
    FROM searches WHERE applist IS NOT NULL
), apps AS (
    SELECT kwid, unnest(items) AS app FROM lists
)
SELECT kwid, app, CAST(count(*) AS BIGINT) AS cnt FROM apps WHERE app <> '' GROUP BY kwid, app
)
SELECT app, list_sort(list(DISTINCT kwid)) AS kwids, CAST(count(DISTINCT kwid) AS INTEGER) AS n_kwids
FROM kac GROUP BY app
