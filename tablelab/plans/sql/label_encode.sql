WITH u AS (
  SELECT dataset_id, 'city' AS column_name, city AS value FROM observations
  UNION ALL SELECT dataset_id, 'plan', plan FROM observations
  UNION ALL SELECT dataset_id, 'signup_date', signup_date FROM observations
  UNION ALL SELECT dataset_id, 'comment', comment FROM observations),
d AS (
  SELECT DISTINCT dataset_id, column_name,
         regexp_replace(coalesce(value, 'Unknown'), '^[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS value
  FROM u)
SELECT dataset_id, column_name, value,
       row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY value) - 1 AS code
FROM d
