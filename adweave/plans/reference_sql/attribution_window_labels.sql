-- Impression rows labelled 1 when the id converts on the impression day or the day after.
WITH conv AS (
    SELECT DISTINCT regexp_extract(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[^ \t]*', 0) AS cid,
           conv_day
    FROM conversions
    WHERE starts_with(regexp_extract(src_file, '[^/]*$', 0), 'cov')
      AND regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
)
SELECT i.cid, i.day,
       CAST(EXISTS (SELECT 1 FROM conv c WHERE c.cid = i.cid AND c.conv_day BETWEEN i.day AND i.day + 1) AS INTEGER)
           AS label
FROM impressions i
