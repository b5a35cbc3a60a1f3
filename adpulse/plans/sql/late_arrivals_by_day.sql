WITH k AS (
  SELECT CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
         strptime(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || regexp_extract(source_file, 'adlog-([0-9]{2})-c', 1), '%Y-%m-%d %H') AS file_hour,
         CASE WHEN regexp_matches(f[12], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(f[12], '%Y-%m-%d %H:%M:%S') END AS ev
  FROM (SELECT source_file, string_split(value, ',') AS f FROM ad_log_lines) s WHERE len(f) >= 85),
l AS (SELECT *, date_diff('second', ev, file_hour) AS lag FROM k)
SELECT file_day, count(*)::BIGINT AS lines, count_if(lag > 3600)::BIGINT AS late_lines, count_if(ev IS NULL)::BIGINT AS unparsed_dates,
  max(CASE WHEN lag > 3600 THEN lag END)::BIGINT AS max_lag_seconds FROM l GROUP BY file_day
