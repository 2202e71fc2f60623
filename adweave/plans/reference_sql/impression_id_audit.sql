-- Ids delivered more than once: copies, distinct variants, first and last arrival.
WITH v AS (
    SELECT *, count(*) AS n FROM impressions GROUP BY ALL
)
SELECT cid, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v GROUP BY cid HAVING sum(n) > 1
