-- Per impression day: rows, distinct ids, rows converted within one day, their share.
WITH conv AS (
    SELECT DISTINCT regexp_extract(l, '^[^ \t]*', 0) AS cid, conv_day
    FROM (SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS l, conv_day FROM conversions
          WHERE starts_with(regexp_extract(src_file, '[^/]*$', 0), 'cov'))
    WHERE l <> ''
), hit AS (
    SELECT DISTINCT i.cid, i.day FROM (SELECT DISTINCT cid, day FROM impressions) i
    JOIN conv c ON c.cid = i.cid AND c.conv_day BETWEEN i.day AND i.day + INTERVAL 1 DAY
)
SELECT i.day, CAST(count(*) AS BIGINT) AS impressions, CAST(count(DISTINCT i.cid) AS BIGINT) AS distinct_ids,
       CAST(count(h.cid) AS BIGINT) AS converted, count(h.cid) / count(*) AS share
FROM impressions i LEFT JOIN hit h ON h.cid = i.cid AND h.day = i.day
GROUP BY i.day
