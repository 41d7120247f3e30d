WITH v AS (SELECT monthly_spend AS v FROM observations WHERE monthly_spend IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(least(greatest(floor((v - lo) / ((hi - lo) / 30)) + 1, 1), 30) AS INTEGER) AS bin, count(*) AS n
      FROM v, r GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower, lo + g.bin * ((hi - lo) / 30) AS upper, coalesce(n, 0) AS n
FROM g CROSS JOIN r LEFT JOIN b USING (bin)
