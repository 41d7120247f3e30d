SELECT obs_id, dataset_id, CASE WHEN is_member THEN 1 ELSE 0 END AS is_member_code FROM observations
