WITH d AS (SELECT plan AS x, income AS y FROM observations WHERE plan IS NOT NULL AND income IS NOT NULL),
q AS (SELECT x, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
      FROM d GROUP BY x),
w AS (SELECT d.x, min(CASE WHEN y >= q1 - 1.5 * (q3 - q1) THEN y END) AS whisker_low,
             max(CASE WHEN y <= q3 + 1.5 * (q3 - q1) THEN y END) AS whisker_high,
             count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_outliers
      FROM d JOIN q USING (x) GROUP BY d.x)
SELECT x, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM q JOIN w USING (x)
