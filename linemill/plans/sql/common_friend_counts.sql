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
)
SELECT e1.person AS a, e2.person AS b, count(*)::BIGINT AS common
FROM e e1 JOIN e e2 ON e1.friend = e2.friend AND e1.person < e2.person GROUP BY 1, 2
