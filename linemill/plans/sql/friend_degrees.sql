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
), nodes AS (SELECT person AS name FROM en UNION SELECT friend FROM e)
SELECT n.name, (SELECT count(*) FROM e WHERE e.person = n.name)::BIGINT AS out_degree, (SELECT count(*) FROM e WHERE e.friend = n.name)::BIGINT AS in_degree FROM nodes n
