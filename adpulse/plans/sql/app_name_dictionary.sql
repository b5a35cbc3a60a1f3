SELECT appid, name FROM (SELECT appid, arg_max(name, line_no) AS name FROM (SELECT line_no, f[1] AS provider_key, f[2] AS name, f[5] AS appid FROM (SELECT line_no, string_split_regex(value, '[ \t\n\x0B\f\r]') AS f FROM app_dict_lines) WHERE len(f) >= 5) GROUP BY appid) d
