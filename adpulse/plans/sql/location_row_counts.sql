SELECT provincename, cityname, count(*)::BIGINT AS counts FROM ad_events GROUP BY provincename, cityname
