SELECT plan AS x, count(*) AS n, avg(monthly_spend) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(monthly_spend) END AS sd,
       avg(monthly_spend) - 1.96 * CASE WHEN count(*) >= 2 THEN stddev_samp(monthly_spend) END / sqrt(count(*)) AS ci_low,
       avg(monthly_spend) + 1.96 * CASE WHEN count(*) >= 2 THEN stddev_samp(monthly_spend) END / sqrt(count(*)) AS ci_high
FROM observations WHERE plan IS NOT NULL AND monthly_spend IS NOT NULL GROUP BY plan
