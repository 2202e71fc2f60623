-- Directed pairs split at the first dash, with their line counts.
SELECT CASE WHEN contains(line, '-') THEN substring(line, 1, strpos(line, '-') - 1) ELSE line END AS src,
       CASE WHEN contains(line, '-') THEN substring(line, strpos(line, '-') + 1) END AS dst,
       CAST(count(*) AS BIGINT) AS lines
FROM connections GROUP BY 1, 2
