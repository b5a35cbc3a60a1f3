SELECT adspacetype, hour, impressions, clicks, CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS ctr
FROM (
  SELECT adspacetype, hour(CASE WHEN regexp_matches(requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END)::INTEGER AS hour,
    count_if(coalesce(requestmode,0)=2 AND coalesce(iseffective,0)=1)::BIGINT AS impressions,
    count_if(coalesce(requestmode,0)=3 AND coalesce(iseffective,0)=1)::BIGINT AS clicks
  FROM ad_events GROUP BY 1, 2) x
