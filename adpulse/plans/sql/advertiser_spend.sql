SELECT advertisersid,
  count_if(eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND pay_<>0)::BIGINT AS wins,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN price_ ELSE 0 END)::DOUBLE/1000 AS winprice,
  sum(CASE WHEN eff_=1 AND bill_=1 AND win_=1 THEN pay_ ELSE 0 END)::DOUBLE/1000 AS spend,
  count(DISTINCT CASE WHEN eff_=1 AND bill_=1 AND win_=1 AND ord_<>0 THEN adorderid END)::BIGINT AS orders
FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM ad_events) t GROUP BY advertisersid
