SELECT day, adplatformproviderid, bids, wins, CASE WHEN bids > 0 THEN wins::DOUBLE / bids END AS win_rate, spend
FROM (
  SELECT CAST(CASE WHEN regexp_matches(requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, adplatformproviderid,
    count_if(coalesce(iseffective,0)=1 AND coalesce(isbilling,0)=1 AND coalesce(isbid,0)=1)::BIGINT AS bids,
    count_if(coalesce(iseffective,0)=1 AND coalesce(isbilling,0)=1 AND coalesce(isbid,0)=1 AND coalesce(iswin,0)=1 AND coalesce(adpayment,0)<>0)::BIGINT AS wins,
    sum(CASE WHEN coalesce(iseffective,0)=1 AND coalesce(isbilling,0)=1 AND coalesce(iswin,0)=1 THEN coalesce(adpayment,0) ELSE 0 END)::DOUBLE/1000 AS spend
  FROM ad_events GROUP BY 1, 2) x
