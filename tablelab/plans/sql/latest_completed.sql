SELECT owner_id, arg_max(model_id, (created_at, model_id)) AS model_id,
       arg_max(model_path, (created_at, model_id)) AS model_path, max(created_at) AS created_at
FROM model_runs JOIN dataset_registry USING (dataset_id)
WHERE training_status = 'completed' GROUP BY owner_id
