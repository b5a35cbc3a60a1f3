WITH x AS (SELECT hour(CASE WHEN regexp_matches(c.requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(c.requestdate, '%Y-%m-%d %H:%M:%S') END)::INTEGER AS hour, coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || mac END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfa END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androidid END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || macmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfamd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androididmd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || macsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfasha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OP:' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN:' || androididsha1 END, '其他') AS uid_, unnest(list_distinct(ca.areas)) AS area FROM (SELECT *, (substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 25) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 20) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 15) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 10) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 5) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lo_ - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((la_ - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 0) & 31 AS INTEGER) + 1, 1)) AS geohash FROM (SELECT *, CASE WHEN lo_ BETWEEN 73 AND 136 AND la_ BETWEEN 3 AND 53 THEN true ELSE false END AS inbox_ FROM (SELECT *, coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) AS lo_, coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) AS la_ FROM ad_events) a) b WHERE inbox_) c JOIN (SELECT coalesce(c.geohash, r.geohash) AS geohash,
   coalesce(CASE WHEN c.geohash IS NOT NULL THEN list_filter(c.areas, lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)) END, r.r.areas) AS areas,
   c.geohash IS NOT NULL AS cached, r.geohash IS NOT NULL AS replied
 FROM area_cache c FULL OUTER JOIN (SELECT geohash, arg_min({'areas': areas, 'fetched_at': fetched_at}, {'a': -epoch_us(fetched_at), 'lo': long, 'la': lat, 'b': body}) AS r
  FROM (SELECT *, (substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 25) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 20) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 15) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 10) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 5) & 31 AS INTEGER) + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((long - (-180.0)) / 360.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765) << 1) | (((((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459) << 1) | ((((((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135) << 2) | (((((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935) << 4) | ((((greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767))) << 8) | (greatest(0, least(CAST(floor((lat - (-90.0)) / 180.0 * 32768) AS BIGINT), 32767)))) & 16711935)) & 252645135)) & 858993459)) & 1431655765)) >> 0) & 31 AS INTEGER) + 1, 1)) AS geohash, CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') = '1' THEN coalesce(list_filter(list_transform(CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]), lambda a: CASE WHEN json_type(a) = 'OBJECT' THEN json_extract_string(a, '$.name') END), lambda n: coalesce(regexp_matches(n, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)), []) ELSE [] END AS areas FROM geocode_replies WHERE body IS NOT NULL) g GROUP BY geohash) r ON c.geohash = r.geohash) ca ON c.geohash = ca.geohash)
SELECT area, hour, count(*)::BIGINT AS events, count(DISTINCT CASE WHEN uid_ <> '其他' THEN uid_ END)::BIGINT AS users FROM x GROUP BY area, hour
