-- Largest numeric id of each name, and the number of ids sharing it.
WITH d AS (SELECT DISTINCT kw, kwid FROM keywords WHERE kw IS NOT NULL)
SELECT kw, arg_max(kwid, TRY_CAST(kwid AS DECIMAL(38, 0))) AS kwid, CAST(count(*) AS INTEGER) AS ids
FROM d GROUP BY kw
