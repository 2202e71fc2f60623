-- Per heat-table keyword: row counts by hint quality, whether it is known and passes the heat floor.
WITH kh AS (
SELECT kwid, CAST(count(*) AS BIGINT) AS hints, CAST(floor(sum(hint) / count(*)) AS BIGINT) AS heat
FROM heat_hints WHERE hint IS NOT NULL GROUP BY kwid
)
SELECT h.kwid, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE h.hint IS NULL) AS BIGINT) AS null_hints,
       CAST(count(*) FILTER (WHERE h.hint <= 0) AS BIGINT) AS nonpositive,
       h.kwid IN (SELECT kwid FROM keywords) AS known,
       coalesce(any_value(kh.heat) >= 4605, false) AS passes
FROM heat_hints h LEFT JOIN kh ON h.kwid = kh.kwid
GROUP BY h.kwid
