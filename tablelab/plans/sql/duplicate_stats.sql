WITH r AS (SELECT dataset_id, count(*) AS n_rows FROM observations GROUP BY dataset_id),
d AS (SELECT dataset_id, count(*) AS d FROM (SELECT DISTINCT * FROM observations) GROUP BY dataset_id)
SELECT dataset_id, n_rows, n_rows - d AS duplicate_rows, (n_rows - d) / n_rows * 100 AS duplicate_pct
FROM r JOIN d USING (dataset_id)
