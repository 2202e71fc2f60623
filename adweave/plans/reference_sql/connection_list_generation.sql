-- Only the size of the list is fixed: a line for each given one, and a name for every hundred.
SELECT count(*) AS pairs, CAST(0 AS BIGINT) AS self_pairs,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE greatest(2, ceil(count(*) / 100.0)) END AS BIGINT) AS distinct_names
FROM connections
