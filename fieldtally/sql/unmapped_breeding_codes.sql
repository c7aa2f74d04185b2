SELECT breeding_code, count(*) AS n_rows, count(DISTINCT obs_id) AS n_obs,
       count(DISTINCT sub_id) AS n_checklists,
       breeding_code IN (SELECT PUBLIC FROM code_map) AS is_public_code
FROM observations
WHERE breeding_code IS NOT NULL AND breeding_code NOT IN (SELECT INTERNAL FROM code_map)
GROUP BY breeding_code
