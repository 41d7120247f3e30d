SELECT r.dataset_id, r.name, r.owner_id, o.username, r.status,
  coalesce((SELECT count(*) FROM observations x WHERE x.dataset_id = r.dataset_id), 0) AS n_rows,
  coalesce((SELECT count(*) FROM model_runs x WHERE x.dataset_id = r.dataset_id), 0) AS n_runs,
  coalesce((SELECT count(*) FROM chart_saves x WHERE x.dataset_id = r.dataset_id), 0) AS n_charts,
  (SELECT arg_max(action, (logged_at, log_id)) FROM prep_log x WHERE x.dataset_id = r.dataset_id) AS last_action
FROM dataset_registry r LEFT JOIN owners o USING (owner_id)
