WITH g AS (SELECT city AS x, coalesce(sum(monthly_spend), 0) AS total FROM observations WHERE city IS NOT NULL GROUP BY city)
SELECT x, total, total / sum(total) OVER () AS share FROM g
