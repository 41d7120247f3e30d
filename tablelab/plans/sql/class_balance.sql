WITH c AS (SELECT churned AS class, count(*) AS n FROM (SELECT DISTINCT * FROM observations)
           WHERE churned IS NOT NULL GROUP BY churned)
SELECT class, n, min(n) OVER () / max(n) OVER () AS ratio, min(n) OVER () / max(n) OVER () < 0.8 AS imbalanced FROM c
