SELECT CASE WHEN strpos(line, 'shop') > 0 THEN 'shop' ELSE 'other' END AS route, line FROM url_lines
