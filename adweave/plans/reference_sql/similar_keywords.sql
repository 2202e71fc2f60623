-- Best 200 related keywords of each mean request by cosine blended with normalized heat.
WITH r AS (
    SELECT request_id, keyword, method,
           regexp_replace(weight, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS wtxt
    FROM expansion_requests
), v AS (
    SELECT request_id, keyword, method,
           CASE WHEN regexp_full_match(wtxt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(wtxt AS DOUBLE) END AS weight_value
    FROM r
), valid AS (
    SELECT request_id, method, weight_value,
           regexp_replace(regexp_replace(keyword, '^[\r\n]+|[\r\n]+$', '', 'g'), '[\[\]]', '', 'g') AS keyword_clean
    FROM v
    WHERE NOT (weight_value IS NULL OR weight_value < 0 OR weight_value > 1) AND keyword IS NOT NULL
), lists AS (
    SELECT kwid, string_split(substring(applist, 2, greatest(length(applist) - 2, 0)), ',')[1:200] AS items
    FROM searches WHERE applist IS NOT NULL
), kac AS (
    SELECT kwid, app, CAST(count(*) AS BIGINT) AS cnt
    FROM (SELECT kwid, unnest(items) AS app FROM lists) WHERE app <> '' GROUP BY kwid, app
), ids AS (
    SELECT kw, arg_max(kwid, TRY_CAST(kwid AS DECIMAL(38, 0))) AS kwid
    FROM (SELECT DISTINCT kw, kwid FROM keywords WHERE kw IS NOT NULL) GROUP BY kw
), heat AS (
    SELECT kwid, CAST(floor(sum(hint) / count(*)) AS BIGINT) AS heat
    FROM heat_hints WHERE hint IS NOT NULL GROUP BY kwid
), inputs AS (
    SELECT q.request_id, q.weight_value, i.kwid AS input_kwid
    FROM valid q JOIN ids i ON i.kw = regexp_replace(q.keyword_clean, '^[ \t]+|[ \t]+$', '', 'g')
    WHERE q.method = 'mean'
), shared AS (
    SELECT n.request_id, n.weight_value, n.input_kwid, c.kwid, CAST(count(*) AS INTEGER) AS shared,
           sum(a.cnt * c.cnt) AS dot
    FROM inputs n JOIN kac a ON a.kwid = n.input_kwid JOIN kac c ON c.app = a.app
    GROUP BY n.request_id, n.weight_value, n.input_kwid, c.kwid
), ranked AS (
    SELECT s.request_id, s.weight_value, s.input_kwid, s.kwid, s.shared, s.dot, h.heat,
           CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY s.shared DESC, s.kwid) AS INTEGER) AS place
    FROM shared s JOIN heat h ON h.kwid = s.kwid WHERE h.heat >= 4605
), cands AS (
    SELECT *, max(heat) OVER (PARTITION BY request_id) AS maxh FROM ranked WHERE place <= 2000
), parts AS (
    SELECT *, CASE WHEN maxh = 4605 THEN 0.0 ELSE (heat - 4605) / (maxh - 4605) * (1 - weight_value) END AS heat_part
    FROM cands
), norms AS (
    SELECT kwid, sqrt(sum(CAST(cnt AS DOUBLE) * cnt)) AS norm FROM kac GROUP BY kwid
), names AS (
    SELECT kwid, max(kw) AS kw FROM keywords GROUP BY kwid
), scored AS (
    SELECT p.request_id, p.kwid, nm.kw, p.heat,
           CASE WHEN n1.norm * n2.norm IS NULL OR n1.norm * n2.norm = 0 THEN 0.0
                ELSE coalesce(p.dot, 0) / (n1.norm * n2.norm) END AS cosine,
           p.weight_value, p.heat_part
    FROM parts p JOIN names nm ON nm.kwid = p.kwid AND nm.kw IS NOT NULL
    LEFT JOIN norms n1 ON n1.kwid = p.input_kwid LEFT JOIN norms n2 ON n2.kwid = p.kwid
    WHERE p.kwid <> p.input_kwid
), top AS (
    SELECT request_id, kwid, kw, cosine, heat, 100.0 * (cosine * weight_value + heat_part) AS score FROM scored
)
SELECT request_id, position, kwid, kw, cosine, heat, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, kwid) AS INTEGER) AS position
    FROM top
) WHERE position <= 200
