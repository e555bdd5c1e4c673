WITH t AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM doc_lines
)
, c AS (SELECT word, file_name, count(*)::BIGINT AS n FROM t WHERE word <> '' GROUP BY word, file_name),
f AS (SELECT file_name, sum(n) AS tokens FROM c GROUP BY file_name),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nd AS (SELECT count(DISTINCT file_name) AS docs FROM doc_lines)
SELECT c.word, c.file_name, c.n, c.n / f.tokens AS tf, ln(nd.docs / d.df) AS idf, (c.n / f.tokens) * ln(nd.docs / d.df) AS tf_idf
FROM c JOIN f USING (file_name) JOIN d USING (word), nd
