WITH u AS (
  SELECT 'city' AS column_name, city AS value FROM observations
  UNION ALL SELECT 'plan', plan FROM observations
  UNION ALL SELECT 'signup_date', signup_date FROM observations
  UNION ALL SELECT 'comment', comment FROM observations
  UNION ALL SELECT 'churned', churned FROM observations),
f AS (SELECT column_name, value, count(*) AS cnt FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
p AS (SELECT column_name, sum(cnt) AS count, count(*) AS uniq, max(cnt) AS freq FROM f GROUP BY 1),
t AS (SELECT f.column_name, min(value) AS top FROM f JOIN p ON f.column_name = p.column_name AND f.cnt = p.freq GROUP BY 1),
names AS (SELECT * FROM (VALUES ('city'), ('plan'), ('signup_date'), ('comment'), ('churned')) v(column_name))
SELECT n.column_name, CAST(coalesce(p.count, 0) AS BIGINT) AS count, coalesce(p.uniq, 0) AS "unique", t.top, p.freq
FROM names n LEFT JOIN p USING (column_name) LEFT JOIN t USING (column_name)
