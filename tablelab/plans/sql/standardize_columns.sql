WITH m AS (
  SELECT dataset_id, quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income,
         quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS m_ten
  FROM observations GROUP BY dataset_id),
f AS (
  SELECT obs_id, dataset_id, coalesce(age, m_age) AS age, coalesce(income, m_income) AS income,
         coalesce(CAST(tenure_months AS DOUBLE), m_ten) AS ten
  FROM observations JOIN m USING (dataset_id)),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(income) mi, stddev_pop(income) si, avg(ten) mt, stddev_pop(ten) st FROM f)
SELECT obs_id, dataset_id,
  CASE WHEN age IS NULL THEN NULL WHEN sa = 0 THEN 0 ELSE (age - ma) / sa END AS age,
  CASE WHEN income IS NULL THEN NULL WHEN si = 0 THEN 0 ELSE (income - mi) / si END AS income,
  CASE WHEN ten IS NULL THEN NULL WHEN st = 0 THEN 0 ELSE (ten - mt) / st END AS tenure_months
FROM f, s
