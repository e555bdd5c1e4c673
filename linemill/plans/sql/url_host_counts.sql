WITH t AS (SELECT trim(line, ' ') AS s FROM url_lines)
SELECT translate(regexp_extract(s, '://([^/?:]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       count(*)::BIGINT AS lines
FROM t WHERE strpos(s, '://') > 0 GROUP BY 1
