SELECT 'sessionid' AS column_name, count_if(sessionid IS NULL)::BIGINT AS nulls, count_if(sessionid IS NOT NULL AND NOT coalesce(regexp_matches(sessionid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'advertisersid' AS column_name, count_if(advertisersid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adorderid' AS column_name, count_if(adorderid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adcreativeid' AS column_name, count_if(adcreativeid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adplatformproviderid' AS column_name, count_if(adplatformproviderid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'sdkversion' AS column_name, count_if(sdkversion IS NULL)::BIGINT AS nulls, count_if(sdkversion IS NOT NULL AND NOT coalesce(regexp_matches(sdkversion, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adplatformkey' AS column_name, count_if(adplatformkey IS NULL)::BIGINT AS nulls, count_if(adplatformkey IS NOT NULL AND NOT coalesce(regexp_matches(adplatformkey, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'putinmodeltype' AS column_name, count_if(putinmodeltype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'requestmode' AS column_name, count_if(requestmode IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(requestmode IS NOT NULL AND requestmode NOT IN (1,2,3))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adprice' AS column_name, count_if(adprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adppprice' AS column_name, count_if(adppprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'requestdate' AS column_name, count_if(requestdate IS NULL)::BIGINT AS nulls, count_if(requestdate IS NOT NULL AND NOT coalesce(regexp_matches(requestdate, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'ip' AS column_name, count_if(ip IS NULL)::BIGINT AS nulls, count_if(ip IS NOT NULL AND NOT coalesce(regexp_matches(ip, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'appid' AS column_name, count_if(appid IS NULL)::BIGINT AS nulls, count_if(appid IS NOT NULL AND NOT coalesce(regexp_matches(appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'appname' AS column_name, count_if(appname IS NULL)::BIGINT AS nulls, count_if(appname IS NOT NULL AND NOT coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'uuid' AS column_name, count_if(uuid IS NULL)::BIGINT AS nulls, count_if(uuid IS NOT NULL AND NOT coalesce(regexp_matches(uuid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'device' AS column_name, count_if(device IS NULL)::BIGINT AS nulls, count_if(device IS NOT NULL AND NOT coalesce(regexp_matches(device, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'client' AS column_name, count_if(client IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(client IS NOT NULL AND client NOT IN (0,1,2,3,4))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'osversion' AS column_name, count_if(osversion IS NULL)::BIGINT AS nulls, count_if(osversion IS NOT NULL AND NOT coalesce(regexp_matches(osversion, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'density' AS column_name, count_if(density IS NULL)::BIGINT AS nulls, count_if(density IS NOT NULL AND NOT coalesce(regexp_matches(density, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'pw' AS column_name, count_if(pw IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'ph' AS column_name, count_if(ph IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'long' AS column_name, count_if(long IS NULL)::BIGINT AS nulls, count_if(long IS NOT NULL AND NOT coalesce(regexp_matches(long, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'lat' AS column_name, count_if(lat IS NULL)::BIGINT AS nulls, count_if(lat IS NOT NULL AND NOT coalesce(regexp_matches(lat, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'provincename' AS column_name, count_if(provincename IS NULL)::BIGINT AS nulls, count_if(provincename IS NOT NULL AND NOT coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'cityname' AS column_name, count_if(cityname IS NULL)::BIGINT AS nulls, count_if(cityname IS NOT NULL AND NOT coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'ispid' AS column_name, count_if(ispid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'ispname' AS column_name, count_if(ispname IS NULL)::BIGINT AS nulls, count_if(ispname IS NOT NULL AND NOT coalesce(regexp_matches(ispname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'networkmannerid' AS column_name, count_if(networkmannerid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'networkmannername' AS column_name, count_if(networkmannername IS NULL)::BIGINT AS nulls, count_if(networkmannername IS NOT NULL AND NOT coalesce(regexp_matches(networkmannername, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'iseffective' AS column_name, count_if(iseffective IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(iseffective IS NOT NULL AND iseffective NOT IN (0,1))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'isbilling' AS column_name, count_if(isbilling IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(isbilling IS NOT NULL AND isbilling NOT IN (0,1))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adspacetype' AS column_name, count_if(adspacetype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adspacetypename' AS column_name, count_if(adspacetypename IS NULL)::BIGINT AS nulls, count_if(adspacetypename IS NOT NULL AND NOT coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'devicetype' AS column_name, count_if(devicetype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'processnode' AS column_name, count_if(processnode IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(processnode IS NOT NULL AND processnode NOT IN (0,1,2,3))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'apptype' AS column_name, count_if(apptype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'district' AS column_name, count_if(district IS NULL)::BIGINT AS nulls, count_if(district IS NOT NULL AND NOT coalesce(regexp_matches(district, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'paymode' AS column_name, count_if(paymode IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'isbid' AS column_name, count_if(isbid IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(isbid IS NOT NULL AND isbid NOT IN (0,1))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'bidprice' AS column_name, count_if(bidprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'winprice' AS column_name, count_if(winprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'iswin' AS column_name, count_if(iswin IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, count_if(iswin IS NOT NULL AND iswin NOT IN (0,1))::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'cur' AS column_name, count_if(cur IS NULL)::BIGINT AS nulls, count_if(cur IS NOT NULL AND NOT coalesce(regexp_matches(cur, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'rate' AS column_name, count_if(rate IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'cnywinprice' AS column_name, count_if(cnywinprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'imei' AS column_name, count_if(imei IS NULL)::BIGINT AS nulls, count_if(imei IS NOT NULL AND NOT coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'mac' AS column_name, count_if(mac IS NULL)::BIGINT AS nulls, count_if(mac IS NOT NULL AND NOT coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'idfa' AS column_name, count_if(idfa IS NULL)::BIGINT AS nulls, count_if(idfa IS NOT NULL AND NOT coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'openudid' AS column_name, count_if(openudid IS NULL)::BIGINT AS nulls, count_if(openudid IS NOT NULL AND NOT coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'androidid' AS column_name, count_if(androidid IS NULL)::BIGINT AS nulls, count_if(androidid IS NOT NULL AND NOT coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'rtbprovince' AS column_name, count_if(rtbprovince IS NULL)::BIGINT AS nulls, count_if(rtbprovince IS NOT NULL AND NOT coalesce(regexp_matches(rtbprovince, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'rtbcity' AS column_name, count_if(rtbcity IS NULL)::BIGINT AS nulls, count_if(rtbcity IS NOT NULL AND NOT coalesce(regexp_matches(rtbcity, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'rtbdistrict' AS column_name, count_if(rtbdistrict IS NULL)::BIGINT AS nulls, count_if(rtbdistrict IS NOT NULL AND NOT coalesce(regexp_matches(rtbdistrict, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'rtbstreet' AS column_name, count_if(rtbstreet IS NULL)::BIGINT AS nulls, count_if(rtbstreet IS NOT NULL AND NOT coalesce(regexp_matches(rtbstreet, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'storeurl' AS column_name, count_if(storeurl IS NULL)::BIGINT AS nulls, count_if(storeurl IS NOT NULL AND NOT coalesce(regexp_matches(storeurl, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'realip' AS column_name, count_if(realip IS NULL)::BIGINT AS nulls, count_if(realip IS NOT NULL AND NOT coalesce(regexp_matches(realip, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'isqualityapp' AS column_name, count_if(isqualityapp IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'bidfloor' AS column_name, count_if(bidfloor IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'aw' AS column_name, count_if(aw IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'ah' AS column_name, count_if(ah IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'imeimd5' AS column_name, count_if(imeimd5 IS NULL)::BIGINT AS nulls, count_if(imeimd5 IS NOT NULL AND NOT coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'macmd5' AS column_name, count_if(macmd5 IS NULL)::BIGINT AS nulls, count_if(macmd5 IS NOT NULL AND NOT coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'idfamd5' AS column_name, count_if(idfamd5 IS NULL)::BIGINT AS nulls, count_if(idfamd5 IS NOT NULL AND NOT coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'openudidmd5' AS column_name, count_if(openudidmd5 IS NULL)::BIGINT AS nulls, count_if(openudidmd5 IS NOT NULL AND NOT coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'androididmd5' AS column_name, count_if(androididmd5 IS NULL)::BIGINT AS nulls, count_if(androididmd5 IS NOT NULL AND NOT coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'imeisha1' AS column_name, count_if(imeisha1 IS NULL)::BIGINT AS nulls, count_if(imeisha1 IS NOT NULL AND NOT coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'macsha1' AS column_name, count_if(macsha1 IS NULL)::BIGINT AS nulls, count_if(macsha1 IS NOT NULL AND NOT coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'idfasha1' AS column_name, count_if(idfasha1 IS NULL)::BIGINT AS nulls, count_if(idfasha1 IS NOT NULL AND NOT coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'openudidsha1' AS column_name, count_if(openudidsha1 IS NULL)::BIGINT AS nulls, count_if(openudidsha1 IS NOT NULL AND NOT coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'androididsha1' AS column_name, count_if(androididsha1 IS NULL)::BIGINT AS nulls, count_if(androididsha1 IS NOT NULL AND NOT coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'uuidunknow' AS column_name, count_if(uuidunknow IS NULL)::BIGINT AS nulls, count_if(uuidunknow IS NOT NULL AND NOT coalesce(regexp_matches(uuidunknow, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'userid' AS column_name, count_if(userid IS NULL)::BIGINT AS nulls, count_if(userid IS NOT NULL AND NOT coalesce(regexp_matches(userid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'iptype' AS column_name, count_if(iptype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'initbidprice' AS column_name, count_if(initbidprice IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adpayment' AS column_name, count_if(adpayment IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'agentrate' AS column_name, count_if(agentrate IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'lomarkrate' AS column_name, count_if(lomarkrate IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'adxrate' AS column_name, count_if(adxrate IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'title' AS column_name, count_if(title IS NULL)::BIGINT AS nulls, count_if(title IS NOT NULL AND NOT coalesce(regexp_matches(title, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'keywords' AS column_name, count_if(keywords IS NULL)::BIGINT AS nulls, count_if(keywords IS NOT NULL AND NOT coalesce(regexp_matches(keywords, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'tagid' AS column_name, count_if(tagid IS NULL)::BIGINT AS nulls, count_if(tagid IS NOT NULL AND NOT coalesce(regexp_matches(tagid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'callbackdate' AS column_name, count_if(callbackdate IS NULL)::BIGINT AS nulls, count_if(callbackdate IS NOT NULL AND NOT coalesce(regexp_matches(callbackdate, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'channelid' AS column_name, count_if(channelid IS NULL)::BIGINT AS nulls, count_if(channelid IS NOT NULL AND NOT coalesce(regexp_matches(channelid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false))::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
UNION ALL
SELECT 'mediatype' AS column_name, count_if(mediatype IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks, NULL::BIGINT AS out_of_domain FROM ad_events
