-- Greatest name of each keyword id.
SELECT kwid, max(kw) AS kw FROM keywords GROUP BY kwid
