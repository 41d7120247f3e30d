SELECT k.keyword,
  count(*) FILTER (WHERE contains(lower(description), k.keyword) AND uploaded_at >= TIMESTAMP '2024-12-01') AS current,
  count(*) FILTER (WHERE contains(lower(description), k.keyword) AND uploaded_at >= TIMESTAMP '2024-11-01'
                   AND uploaded_at < TIMESTAMP '2024-12-01') AS previous
FROM (VALUES ('zel'), ('mar'), ('quiros'), ('danbri')) k(keyword) CROSS JOIN dataset_registry
GROUP BY k.keyword
