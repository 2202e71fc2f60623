-- Valid impression lines of the sum* files, split into the 22 text columns, with the file's day.
WITH parts AS (
    SELECT file_name, line_no,
           string_split(regexp_replace(coalesce(line, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS p
    FROM impression_lines
    WHERE starts_with(file_name, 'sum')
)
SELECT file_name, line_no,
       CAST(try_strptime(substring(split_part(file_name, '_', 2), 1, 8), '%Y%m%d') AS DATE) AS "day",
       p[1] AS cid, p[2] AS adx, p[3] AS ssp, p[4] AS sid, p[5] AS hod, p[6] AS dow, p[7] AS pub_cat1,
       p[8] AS pub_cat2, p[9] AS s_bundle, p[10] AS yob, p[11] AS gender, p[12] AS conn_type, p[13] AS make,
       p[14] AS model, p[15] AS os, p[16] AS osv, p[17] AS country, p[18] AS third_ad_partner,
       p[19] AS ad_cat1, p[20] AS ad_cat2, p[21] AS ad_bundle, p[22] AS marketing_sdk
FROM parts
WHERE len(p) = 22 AND p[1] <> 'cid' AND p[1] <> ''
