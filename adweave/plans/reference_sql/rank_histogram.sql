-- Share of clicked rows in each twentieth of their profile's score ranking, empty buckets included.
WITH ranks AS (
WITH scored AS (
WITH counts AS (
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
), rates AS (
    SELECT cf, af, cv, av, clicks / shows AS ctr FROM counts WHERE clicks <> 0
), imp AS (
    SELECT row_number() OVER () AS rid, * FROM impressions
), r_uc AS (
    SELECT rid, unnest([{'c': 'adx', 'v': adx}, {'c': 'ssp', 'v': ssp}, {'c': 'sid', 'v': sid}, {'c': 'hod', 'v': hod}, {'c': 'dow', 'v': dow}, {'c': 'pub_cat1', 'v': pub_cat1}, {'c': 'pub_cat2', 'v': pub_cat2}, {'c': 's_bundle', 'v': s_bundle}, {'c': 'yob', 'v': yob}, {'c': 'gender', 'v': gender}, {'c': 'conn_type', 'v': conn_type}, {'c': 'make', 'v': make}, {'c': 'model', 'v': model}, {'c': 'os', 'v': os}, {'c': 'osv', 'v': osv}]) AS u, [{'c': 'ad_cat1', 'v': ad_cat1}, {'c': 'ad_cat2', 'v': ad_cat2}, {'c': 'ad_bundle', 'v': ad_bundle}, {'c': 'marketing_sdk', 'v': marketing_sdk}] AS ads FROM imp
), r_uw AS (
    SELECT rid, u.c AS cf, unnest(string_split(coalesce(u.v, ''), '|')) AS cv, ads FROM r_uc
), r_ac AS (
    SELECT rid, cf, cv, unnest(ads) AS a FROM r_uw
), r_aw AS (
    SELECT rid, cf, cv, a.c AS af, unnest(string_split(coalesce(a.v, ''), '|')) AS av FROM r_ac
), per_row AS (
    SELECT rid, count(*) AS matched, list_sum(list_sort(list(ctr))) / count(*) AS score
    FROM r_aw JOIN rates USING (cf, af, cv, av) GROUP BY rid
)
SELECT imp.cid, imp.day, CAST(coalesce(per_row.matched, 0) AS INTEGER) AS matched, per_row.score
FROM imp LEFT JOIN per_row USING (rid)
), w AS (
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
), ids AS (
    SELECT DISTINCT cid, score FROM scored
), rows AS (
    SELECT i.cid,
           concat_ws(',', coalesce(adx, ''), coalesce(ssp, ''), coalesce(sid, ''), coalesce(hod, ''),
                     coalesce(dow, ''), coalesce(pub_cat1, ''), coalesce(pub_cat2, ''), coalesce(s_bundle, ''),
                     coalesce(yob, ''), coalesce(gender, ''), coalesce(conn_type, ''), coalesce(make, ''),
                     coalesce(model, ''), coalesce(os, ''), coalesce(osv, '')) AS profile,
           concat_ws(',', coalesce(ad_cat1, ''), coalesce(ad_cat2, ''), coalesce(ad_bundle, ''),
                     coalesce(marketing_sdk, '')) AS ad,
           CAST(coalesce(w.weight, 0) AS INTEGER) AS weight
    FROM impressions i LEFT JOIN w ON i.cid = w.cid
), clicked AS (
    SELECT DISTINCT profile FROM rows WHERE weight > 0
), ranked AS (
    SELECT r.cid, r.profile, ids.score, r.weight,
           row_number() OVER (PARTITION BY r.profile ORDER BY ids.score DESC, r.weight, r.ad, r.cid) - 1 AS rnk,
           count(*) OVER (PARTITION BY r.profile) AS size
    FROM rows r JOIN ids ON r.cid = ids.cid
    WHERE r.profile IN (SELECT profile FROM clicked) AND ids.score IS NOT NULL
)
SELECT cid, profile, score, weight, CAST(rnk AS INTEGER) AS rank, CAST(size AS INTEGER) AS size
FROM ranked WHERE weight > 0
), counted AS (
    SELECT CAST(floor(rank / size * 20) AS INTEGER) AS bucket, count(*) AS n FROM ranks GROUP BY 1
), buckets AS (
    SELECT CAST(b AS INTEGER) AS bucket FROM range(20) t(b)
), joined AS (
    SELECT b.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS clicked_rows FROM buckets b LEFT JOIN counted c USING (bucket)
)
SELECT bucket, CAST(5 * (bucket + 1) AS INTEGER) AS upper_pct, clicked_rows,
       CASE WHEN sum(clicked_rows) OVER () > 0 THEN clicked_rows / sum(clicked_rows) OVER () ELSE 0.0 END AS share
FROM joined
