-- Crawled rows whose app list is not a well-formed brace list, with the reason.
WITH r AS (
    SELECT kwid, crawled_at, applist,
           CASE WHEN applist IS NULL THEN 'null'
                WHEN length(applist) < 2 OR NOT starts_with(applist, '{') OR NOT ends_with(applist, '}') THEN 'braces'
                WHEN applist <> '{}' AND list_contains(string_split(substring(applist, 2, length(applist) - 2), ','), '') THEN 'empty_item'
                WHEN len(list_filter(string_split(substring(applist, 2, length(applist) - 2), ','),
                                     lambda x: regexp_matches(x, '^[ \t]|[ \t]$'))) > 0 THEN 'blank_item'
           END AS reason
    FROM searches
)
SELECT kwid, crawled_at, reason, applist FROM r WHERE reason IS NOT NULL
