WITH t AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM doc_lines
)
SELECT word, count(*)::BIGINT AS n FROM t GROUP BY word
