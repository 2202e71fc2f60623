-- Count of each column:value feature, null named unknown.
WITH cells AS (
    SELECT unnest([
        {'c': 'adx', 'v': adx}, {'c': 'ssp', 'v': ssp}, {'c': 'sid', 'v': sid}, {'c': 'hod', 'v': hod},
        {'c': 'dow', 'v': dow}, {'c': 'pub_cat1', 'v': pub_cat1}, {'c': 'pub_cat2', 'v': pub_cat2},
        {'c': 's_bundle', 'v': s_bundle}, {'c': 'yob', 'v': yob}, {'c': 'gender', 'v': gender},
        {'c': 'conn_type', 'v': conn_type}, {'c': 'make', 'v': make}, {'c': 'model', 'v': model},
        {'c': 'os', 'v': os}, {'c': 'osv', 'v': osv}, {'c': 'country', 'v': country},
        {'c': 'third_ad_partner', 'v': third_ad_partner}, {'c': 'ad_cat1', 'v': ad_cat1},
        {'c': 'ad_cat2', 'v': ad_cat2}, {'c': 'ad_bundle', 'v': ad_bundle},
        {'c': 'marketing_sdk', 'v': marketing_sdk}]) AS x
    FROM impressions
)
SELECT x.c AS "column", coalesce(x.v, 'unknown') AS value, x.c || ':' || coalesce(x.v, 'unknown') AS feature, CAST(count(*) AS BIGINT) AS "count"
FROM cells GROUP BY 1, 2, 3
