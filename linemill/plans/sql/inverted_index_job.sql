WITH t AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM doc_lines
)
, c AS (SELECT word, file_name, count(*)::BIGINT AS n FROM t GROUP BY word, file_name)
SELECT word, list(struct_pack(file_name := file_name, n := n) ORDER BY file_name) AS postings FROM c GROUP BY word
