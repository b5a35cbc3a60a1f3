SELECT sessionid, count_if(rm_=3)::BIGINT AS clicks, bool_or(rm_=1) AS has_request FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM (SELECT DISTINCT sessionid, advertisersid, adorderid, adcreativeid, adplatformproviderid, sdkversion, adplatformkey, putinmodeltype, requestmode, adprice, adppprice, requestdate, ip, appid, appname, uuid, device, client, osversion, density, pw, ph, long, lat, provincename, cityname, ispid, ispname, networkmannerid, networkmannername, iseffective, isbilling, adspacetype, adspacetypename, devicetype, processnode, apptype, district, paymode, isbid, bidprice, winprice, iswin, cur, rate, cnywinprice, imei, mac, idfa, openudid, androidid, rtbprovince, rtbcity, rtbdistrict, rtbstreet, storeurl, realip, isqualityapp, bidfloor, aw, ah, imeimd5, macmd5, idfamd5, openudidmd5, androididmd5, imeisha1, macsha1, idfasha1, openudidsha1, androididsha1, uuidunknow, userid, iptype, initbidprice, adpayment, agentrate, lomarkrate, adxrate, title, keywords, tagid, callbackdate, channelid, mediatype FROM ad_events)) t GROUP BY sessionid HAVING count_if(rm_=3) > 0 AND NOT bool_or(rm_=2)
