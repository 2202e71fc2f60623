-- Weighted clicks and shows of every cross of a user word and an ad word.
WITH w AS (
WITH parts AS (
    SELECT regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t]+') AS p
    FROM conversions
    WHERE starts_with(regexp_extract(src_file, '[^/]*$', 0), 'cov')
), valid AS (
    SELECT p[1] AS cid, len(p) = 2 AS is_lag,
           CASE WHEN len(p) = 2 THEN
               CASE WHEN TRY_CAST(p[2] AS DOUBLE) < 86400 THEN 10
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 132800 THEN 6
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 259200 THEN 4
                    WHEN TRY_CAST(p[2] AS DOUBLE) < 604800 THEN 2 ELSE 1 END END AS weight
    FROM parts
    WHERE (len(p) = 1 AND p[1] <> '') OR (len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+'))
)
SELECT cid, CAST(coalesce(max(weight), 1) AS INTEGER) AS weight,
       CAST(sum(CASE WHEN is_lag THEN 1 ELSE 0 END) AS BIGINT) AS lag_lines,
       CAST(sum(CASE WHEN is_lag THEN 0 ELSE 1 END) AS BIGINT) AS plain_lines
FROM valid GROUP BY cid

), imp AS (
    SELECT i.*, w.weight FROM impressions i LEFT JOIN w USING (cid)
), uc AS (
    SELECT weight, unnest([{'c': 'adx', 'v': adx}, {'c': 'ssp', 'v': ssp}, {'c': 'sid', 'v': sid}, {'c': 'hod', 'v': hod}, {'c': 'dow', 'v': dow}, {'c': 'pub_cat1', 'v': pub_cat1}, {'c': 'pub_cat2', 'v': pub_cat2}, {'c': 's_bundle', 'v': s_bundle}, {'c': 'yob', 'v': yob}, {'c': 'gender', 'v': gender}, {'c': 'conn_type', 'v': conn_type}, {'c': 'make', 'v': make}, {'c': 'model', 'v': model}, {'c': 'os', 'v': os}, {'c': 'osv', 'v': osv}]) AS u, [{'c': 'ad_cat1', 'v': ad_cat1}, {'c': 'ad_cat2', 'v': ad_cat2}, {'c': 'ad_bundle', 'v': ad_bundle}, {'c': 'marketing_sdk', 'v': marketing_sdk}] AS ads FROM imp
), uw AS (
    SELECT weight, u.c AS cf, unnest(string_split(coalesce(u.v, ''), '|')) AS cv, ads FROM uc
), ac AS (
    SELECT weight, cf, cv, unnest(ads) AS a FROM uw
), aw AS (
    SELECT weight, cf, cv, a.c AS af, unnest(string_split(coalesce(a.v, ''), '|')) AS av FROM ac
)
SELECT cf, af, cv, av, CAST(sum(coalesce(weight, 0)) AS BIGINT) AS clicks,
       CAST(sum(coalesce(weight, 1)) AS BIGINT) AS shows
FROM aw GROUP BY cf, af, cv, av
