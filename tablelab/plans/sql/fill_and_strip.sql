SELECT obs_id, dataset_id,
  regexp_replace(coalesce(city, 'Unknown'), '^[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS city,
  regexp_replace(coalesce(plan, 'Unknown'), '^[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS plan,
  regexp_replace(coalesce(signup_date, 'Unknown'), '^[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS signup_date,
  regexp_replace(coalesce(comment, 'Unknown'), '^[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+|[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]+$', '', 'g') AS comment
FROM observations
