WITH searches AS (
  SELECT unnest(['façade', '数据流 сокол', 'mañana lo']) AS search
), terms AS (
  SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word FROM searches
), tokens AS (
  SELECT file_name, unnest(string_split(line, ' ')) AS word FROM doc_lines
), counts AS (
  SELECT file_name, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL
), sizes AS (
  SELECT file_name, sum(n) AS tokens FROM counts GROUP BY ALL
), rarity AS (
  SELECT word, ln((SELECT count(DISTINCT file_name) FROM doc_lines) / count(*)) AS idf FROM counts GROUP BY ALL
)
SELECT search, file_name, sum(n / tokens * idf) AS score
FROM terms JOIN counts USING (word) JOIN sizes USING (file_name) JOIN rarity USING (word)
GROUP BY search, file_name
HAVING count(*) = (SELECT count(*) FROM terms t WHERE t.search = terms.search)
