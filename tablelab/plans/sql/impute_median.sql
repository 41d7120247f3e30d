WITH m AS (
  SELECT dataset_id, quantile_cont(age, 0.5) AS m_age, quantile_cont(income, 0.5) AS m_income,
         quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS m_ten, quantile_cont(monthly_spend, 0.5) AS m_sp
  FROM observations GROUP BY dataset_id)
SELECT obs_id, dataset_id, coalesce(age, m_age) AS age, coalesce(income, m_income) AS income,
       coalesce(CAST(tenure_months AS DOUBLE), m_ten) AS tenure_months, coalesce(monthly_spend, m_sp) AS monthly_spend
FROM observations JOIN m USING (dataset_id)
