WITH t AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM card_lines
)
SELECT substr(word, 1, 2) AS prefix, count(*)::BIGINT AS n FROM t WHERE length(word) > 2 GROUP BY 1
