SELECT [sessionid, sdkversion, adplatformkey, requestdate, ip, appid, appname, uuid, device, osversion, density, long, lat, provincename, cityname, ispname, networkmannername, adspacetypename, district, cur, imei, mac, idfa, openudid, androidid, rtbprovince, rtbcity, rtbdistrict, rtbstreet, storeurl, realip, imeimd5, macmd5, idfamd5, openudidmd5, androididmd5, imeisha1, macsha1, idfasha1, openudidsha1, androididsha1, uuidunknow, userid, title, keywords, tagid, callbackdate, channelid] AS strings, [advertisersid, adorderid, adcreativeid, adplatformproviderid, putinmodeltype, requestmode, client, pw, ph, ispid, networkmannerid, iseffective, isbilling, adspacetype, devicetype, processnode, apptype, paymode, isbid, iswin, isqualityapp, aw, ah, iptype, mediatype] AS ints, [adprice, adppprice, bidprice, winprice, rate, cnywinprice, bidfloor, initbidprice, adpayment, agentrate, lomarkrate, adxrate] AS doubles, count(*)::BIGINT AS copies FROM ad_events GROUP BY ALL
