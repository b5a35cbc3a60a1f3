SELECT source_file, line_no, len(string_split(value, ','))::INTEGER AS fields, value FROM ad_log_lines WHERE len(string_split(value, ',')) < 85
