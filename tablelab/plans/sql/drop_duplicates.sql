SELECT DISTINCT * FROM observations
