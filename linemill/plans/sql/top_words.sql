WITH t AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM doc_lines
)
, c AS (SELECT word, count(*)::BIGINT AS n FROM t WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 20
