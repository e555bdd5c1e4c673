SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id
FROM flow_lines GROUP BY line HAVING count(*) >= 2
