WITH m AS (
  SELECT dataset_id, quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income,
         quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS m_ten, quantile_cont(monthly_spend, 0.5) AS m_sp
  FROM observations GROUP BY dataset_id),
f AS (
  SELECT obs_id, dataset_id, coalesce(age, m_age) AS age, coalesce(income, m_income) AS income,
         coalesce(CAST(tenure_months AS DOUBLE), m_ten) AS ten, coalesce(monthly_spend, m_sp) AS sp
  FROM observations JOIN m USING (dataset_id)),
q AS (
  SELECT dataset_id,
         quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.5) AS a2, quantile_cont(age, 0.75) AS a3,
         quantile_cont(income, 0.25) AS i1, quantile_cont(income, 0.5) AS i2, quantile_cont(income, 0.75) AS i3,
         quantile_cont(ten, 0.25) AS t1, quantile_cont(ten, 0.5) AS t2, quantile_cont(ten, 0.75) AS t3,
         quantile_cont(sp, 0.25) AS s1, quantile_cont(sp, 0.5) AS s2, quantile_cont(sp, 0.75) AS s3
  FROM f GROUP BY dataset_id)
SELECT obs_id, dataset_id,
  CASE WHEN age < a1 - 1.5 * (a3 - a1) OR age > a3 + 1.5 * (a3 - a1) THEN a2 ELSE age END AS age,
  CASE WHEN income < i1 - 1.5 * (i3 - i1) OR income > i3 + 1.5 * (i3 - i1) THEN i2 ELSE income END AS income,
  CASE WHEN ten < t1 - 1.5 * (t3 - t1) OR ten > t3 + 1.5 * (t3 - t1) THEN t2 ELSE ten END AS tenure_months,
  CASE WHEN sp < s1 - 1.5 * (s3 - s1) OR sp > s3 + 1.5 * (s3 - s1) THEN s2 ELSE sp END AS monthly_spend
FROM f JOIN q USING (dataset_id)
