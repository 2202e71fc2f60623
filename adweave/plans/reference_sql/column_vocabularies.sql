-- Sorted vocabulary of every feature column with a 0-based index and the rows holding each word.
WITH imp AS (
    SELECT row_number() OVER () AS rid, * FROM impressions
), cells AS (
    SELECT rid, unnest([
        {'c': 'adx', 'v': adx}, {'c': 'ssp', 'v': ssp}, {'c': 'sid', 'v': sid}, {'c': 'hod', 'v': hod},
        {'c': 'dow', 'v': dow}, {'c': 'pub_cat1', 'v': pub_cat1}, {'c': 'pub_cat2', 'v': pub_cat2},
        {'c': 's_bundle', 'v': s_bundle}, {'c': 'yob', 'v': yob}, {'c': 'gender', 'v': gender},
        {'c': 'conn_type', 'v': conn_type}, {'c': 'make', 'v': make}, {'c': 'model', 'v': model},
        {'c': 'os', 'v': os}, {'c': 'osv', 'v': osv}, {'c': 'country', 'v': country},
        {'c': 'third_ad_partner', 'v': third_ad_partner}, {'c': 'ad_cat1', 'v': ad_cat1},
        {'c': 'ad_cat2', 'v': ad_cat2}, {'c': 'ad_bundle', 'v': ad_bundle},
        {'c': 'marketing_sdk', 'v': marketing_sdk}]) AS x
    FROM imp
), flat AS (
    SELECT rid, x.c AS c, x.v AS v FROM cells
), multi AS (
    SELECT c, bool_or(coalesce(contains(v, '|'), false)) AS m FROM flat GROUP BY c
), words AS (
    SELECT rid, f.c, f.v AS w FROM flat f JOIN multi USING (c) WHERE NOT multi.m AND f.v IS NOT NULL
    UNION ALL
    SELECT rid, c, w FROM (
        SELECT rid, f.c, unnest(string_split(f.v, '|')) AS w
        FROM flat f JOIN multi USING (c) WHERE multi.m AND f.v IS NOT NULL)
), agg AS (
    SELECT c, w, count(DISTINCT rid) AS n FROM words WHERE w <> '' GROUP BY c, w
)
SELECT c AS "column", w AS "value", CAST(row_number() OVER (PARTITION BY c ORDER BY w) - 1 AS INTEGER) AS "index",
       CAST(n AS BIGINT) AS "rows"
FROM agg
