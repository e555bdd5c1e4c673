SELECT line FROM web_log_lines WHERE strpos(line, ' 200 ') > 0
