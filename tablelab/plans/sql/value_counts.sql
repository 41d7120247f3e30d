WITH c AS (SELECT churned AS value, count(*) AS n FROM observations WHERE churned IS NOT NULL GROUP BY churned)
SELECT value, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
