WITH l AS (
  SELECT line FROM friend_lines WHERE strpos(line, ':') > 0
), en AS (
  SELECT substr(line, 1, strpos(line, ':') - 1) AS person,
         split_part(substr(line, strpos(line, ':') + 1), ':', 1) AS listed
  FROM l
), e AS (
  SELECT DISTINCT person, f AS friend
  FROM (SELECT person, unnest(string_split(listed, ',')) AS f FROM en)
  WHERE f <> ''
), sh AS (SELECT e1.person AS p, e2.person AS q, count(*)::BIGINT AS common FROM e e1 JOIN e e2 ON e1.friend = e2.friend AND e1.person <> e2.person GROUP BY 1, 2),
f AS (SELECT * FROM sh WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.person = sh.p AND e.friend = sh.q)),
r AS (SELECT p, q, common, row_number() OVER (PARTITION BY p ORDER BY common DESC, q) AS rk FROM f)
SELECT p AS person, CAST(rk AS INTEGER) AS rank, q AS suggestion, common FROM r WHERE rk <= 5
