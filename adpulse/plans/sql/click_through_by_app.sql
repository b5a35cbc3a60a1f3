SELECT a.appid, coalesce(d.name, '未知') AS name, a.impressions, a.clicks,
  CASE WHEN a.impressions > 0 THEN a.clicks::DOUBLE / a.impressions END AS ctr
FROM (SELECT appid, count_if(rm_=2 AND eff_=1)::BIGINT AS impressions, count_if(rm_=3 AND eff_=1)::BIGINT AS clicks
      FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM ad_events) t GROUP BY appid) a LEFT JOIN (SELECT appid, arg_max(name, line_no) AS name FROM (SELECT line_no, f[1] AS provider_key, f[2] AS name, f[5] AS appid FROM (SELECT line_no, string_split_regex(value, '[ \t\n\x0B\f\r]') AS f FROM app_dict_lines) WHERE len(f) >= 5) GROUP BY appid) d ON a.appid = d.appid
