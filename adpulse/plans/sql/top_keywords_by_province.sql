WITH k AS (SELECT provincename, unnest(CASE WHEN coalesce(regexp_matches(keywords, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN list_filter(string_split(keywords, '|'), lambda x: (length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 8) ELSE [] END) AS keyword FROM ad_events WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)),
c AS (SELECT provincename, keyword, count(*)::BIGINT AS occurrences FROM k GROUP BY provincename, keyword),
r AS (SELECT *, row_number() OVER (PARTITION BY provincename ORDER BY occurrences DESC, keyword ASC) AS rank FROM c)
SELECT provincename, rank::INTEGER AS rank, keyword, occurrences FROM r WHERE rank <= 10
