-- Lines of the sum* impression files that are not impressions, with the reason each was rejected.
WITH parts AS (
    SELECT file_name, line_no, line,
           string_split(regexp_replace(coalesce(line, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS p
    FROM impression_lines
    WHERE starts_with(file_name, 'sum')
), judged AS (
    SELECT file_name, line_no, line, CAST(len(p) AS INTEGER) AS n_parts,
           CASE WHEN len(p) <> 22 THEN 'width'
                WHEN p[1] = 'cid' THEN 'header'
                WHEN p[1] = '' THEN 'empty_cid' END AS reason
    FROM parts
)
SELECT file_name, line_no, line, n_parts, reason FROM judged WHERE reason IS NOT NULL
