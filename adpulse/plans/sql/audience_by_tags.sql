SELECT user_id, count(*)::BIGINT AS events FROM (SELECT coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || mac END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfa END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androidid END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || macmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfamd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androididmd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || macsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfasha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androididsha1 END, '其他') AS user_id,
  list_filter([CASE WHEN coalesce(adspacetype,0) > 0 THEN {'tag': 'LC:' || printf('%02d', coalesce(adspacetype,0)), 'weight': 1} END, CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN {'tag': 'LN:' || adspacetypename, 'weight': 1} END], lambda x: x IS NOT NULL) AS ad,
  {'tag': 'App:' || coalesce(d.name, '未知'), 'weight': 1} AS app,
  [{'tag': 'CN:' || CAST(coalesce(adplatformproviderid,0) AS VARCHAR), 'weight': 1}] AS channel,
  [{'tag': CASE coalesce(client,0) WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone D00010003' ELSE '其 他 D00010004' END, 'weight': 1}] AS os,
  [{'tag': CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002' WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END, 'weight': 1}] AS carrier,
  [{'tag': CASE WHEN networkmannername = 'WIFI' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002' WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END, 'weight': 1}] AS network,
  list_transform(CASE WHEN coalesce(regexp_matches(keywords, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN list_filter(string_split(keywords, '|'), lambda x: (length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 8) ELSE [] END, lambda k: {'tag': 'K:' || k, 'weight': 1}) AS keywords,
  list_filter([CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN {'tag': 'ZP:' || provincename, 'weight': 1} END, CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN {'tag': 'ZC:' || cityname, 'weight': 1} END], lambda x: x IS NOT NULL) AS location
FROM ad_events e LEFT JOIN (SELECT appid, arg_max(name, line_no) AS name FROM (SELECT line_no, f[1] AS provider_key, f[2] AS name, f[5] AS appid FROM (SELECT line_no, string_split_regex(value, '[ \t\n\x0B\f\r]') AS f FROM app_dict_lines) WHERE len(f) >= 5) GROUP BY appid) d ON e.appid = d.appid) t WHERE user_id <> '其他' GROUP BY user_id
HAVING bool_or(list_contains(list_transform(network, lambda x: x.tag), 'D00020001')) AND bool_or(list_contains(list_transform(keywords, lambda x: x.tag), 'K:游戏'))
