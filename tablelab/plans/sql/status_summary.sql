WITH p AS (SELECT owner_id, count(*) AS total, count(*) FILTER (WHERE status = 'processed') AS processed
           FROM dataset_registry GROUP BY owner_id)
SELECT o.owner_id, coalesce(total, 0) AS total, coalesce(processed, 0) AS processed,
       coalesce(total, 0) - coalesce(processed, 0) AS unprocessed,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE processed / total * 100 END AS pct_processed,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE (total - processed) / total * 100 END AS pct_unprocessed
FROM owners o LEFT JOIN p USING (owner_id)
