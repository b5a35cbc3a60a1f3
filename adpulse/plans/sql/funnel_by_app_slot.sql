WITH t AS (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM ad_events),
req AS (SELECT DISTINCT sessionid, appid, adspacetype FROM t WHERE rm_=1),
o AS (SELECT sessionid, bool_or(rm_=2 AND eff_=1) AS shown, bool_or(rm_=3 AND eff_=1) AS clicked FROM t GROUP BY sessionid)
SELECT appid, adspacetype, count(*)::BIGINT AS sessions, count_if(shown)::BIGINT AS shown_sessions, count_if(clicked)::BIGINT AS clicked_sessions
FROM req JOIN o ON req.sessionid = o.sessionid GROUP BY appid, adspacetype
