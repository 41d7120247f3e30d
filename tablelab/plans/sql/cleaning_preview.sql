WITH n AS (
  SELECT dataset_id, count(*) AS rows_,
    sum((obs_id IS NULL)::INT + (dataset_id IS NULL)::INT + (age IS NULL OR isnan(age))::INT
      + (income IS NULL OR isnan(income))::INT + (tenure_months IS NULL)::INT + (city IS NULL)::INT
      + (plan IS NULL)::INT + (is_member IS NULL)::INT + (signup_date IS NULL)::INT
      + (last_active IS NULL)::INT + (comment IS NULL)::INT
      + (monthly_spend IS NULL OR isnan(monthly_spend))::INT + (churned IS NULL)::INT) AS nulls
  FROM observations GROUP BY dataset_id),
dd AS (SELECT dataset_id, count(*) AS d FROM (SELECT DISTINCT * FROM observations) GROUP BY dataset_id),
j AS (SELECT * FROM n JOIN dd USING (dataset_id))
SELECT dataset_id, t.task, t.cnt AS count
FROM j, (VALUES ('encode categorical columns'), ('scale numeric columns'), ('handle outliers')) t0(task0),
     LATERAL (SELECT task0 AS task, CAST(NULL AS BIGINT) AS cnt) t
UNION ALL SELECT dataset_id, 'fill missing values', nulls FROM j WHERE nulls > 0
UNION ALL SELECT dataset_id, 'remove duplicate rows', rows_ - d FROM j WHERE rows_ - d > 0
