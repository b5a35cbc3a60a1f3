SELECT ispname AS isp,
  [count_if(rm_=1)::DOUBLE, 0.0, 0.0, count_if(rm_=2 AND eff_=1)::DOUBLE, count_if(rm_=3 AND eff_=1)::DOUBLE,
   count_if(eff_=1 AND bill_=1 AND bid_=1)::DOUBLE, count_if(eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND ord_<>0)::DOUBLE,
   sum(CASE WHEN eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND ord_<>0 THEN price_ ELSE 0 END)::DOUBLE/1000, sum(CASE WHEN eff_=1 AND bill_=1 AND bid_=1 AND win_=1 AND ord_<>0 THEN pay_ ELSE 0 END)::DOUBLE/1000] AS value
FROM (SELECT *, coalesce(requestmode,0) AS rm_, coalesce(processnode,0) AS pn_, coalesce(iseffective,0) AS eff_, coalesce(isbilling,0) AS bill_, coalesce(isbid,0) AS bid_, coalesce(iswin,0) AS win_, coalesce(adorderid,0) AS ord_, coalesce(winprice,0) AS price_, coalesce(adpayment,0) AS pay_ FROM ad_events) t
GROUP BY ispname
