WITH e AS (SELECT line_no, f[1] AS provider_key, f[2] AS name, f[5] AS appid FROM (SELECT line_no, string_split_regex(value, '[ \t\n\x0B\f\r]') AS f FROM app_dict_lines) WHERE len(f) >= 5),
firsts AS (SELECT appid, name, min(line_no) AS first_line FROM e GROUP BY appid, name)
SELECT c.appid, c.lines, c.winning_name, n.names FROM
 (SELECT appid, count(*)::BIGINT AS lines, arg_max(name, line_no) AS winning_name FROM e GROUP BY appid HAVING count(*) >= 2) c
 JOIN (SELECT appid, list(name ORDER BY first_line) AS names FROM firsts GROUP BY appid) n ON c.appid = n.appid
