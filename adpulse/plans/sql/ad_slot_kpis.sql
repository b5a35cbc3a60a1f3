SELECT adspacetype, adspacetypename,
  count_if(rm_=1)::BIGINT AS firstnum,
  count_if(rm_=1 AND pn_>=2)::BIGINT AS isnum,
  count_if(rm_=1 AND pn_=3)::BIGINT AS truenum,
  count_if(rm_=2 AND eff_=1)::BIGINT AS shownum,
  count_if(rm_=3 AND eff_=1)::BIGINT AS clicknum,
  count_if(eff_=1 AND bill_=1 AND bid_=1)::BIGINT AS bidnum,
  count_if(eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND pay_<>0)::BIGINT AS winnum,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN price_ ELSE 0 END)::DOUBLE/1000 AS winprice,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN pay_ ELSE 0 END)::DOUBLE/1000 AS adpay
FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM ad_events) t
GROUP BY adspacetype, adspacetypename
