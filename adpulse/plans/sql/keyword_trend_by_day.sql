WITH k AS (SELECT CAST(CASE WHEN regexp_matches(requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, unnest(CASE WHEN coalesce(regexp_matches(keywords, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN list_filter(string_split(keywords, '|'), lambda x: (length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 8) ELSE [] END) AS keyword FROM ad_events),
c AS (SELECT day, keyword, count(*)::BIGINT AS occurrences FROM k WHERE day IS NOT NULL GROUP BY day, keyword)
SELECT c.day, c.keyword, c.occurrences, coalesce(p.occurrences, 0)::BIGINT AS previous_day_occurrences,
  (c.occurrences - coalesce(p.occurrences, 0))::BIGINT AS change
FROM c LEFT JOIN c p ON p.keyword = c.keyword AND p.day = c.day - INTERVAL 1 DAY
