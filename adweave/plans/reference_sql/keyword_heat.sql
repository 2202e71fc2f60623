-- Floor of the mean of the non-null hints of each keyword.
SELECT kwid, CAST(count(*) AS BIGINT) AS hints, CAST(floor(sum(hint) / count(*)) AS BIGINT) AS heat
FROM heat_hints WHERE hint IS NOT NULL GROUP BY kwid
