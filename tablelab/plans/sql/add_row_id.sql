SELECT row_number() OVER (ORDER BY dataset_id, obs_id) AS ID, obs_id, dataset_id FROM observations
