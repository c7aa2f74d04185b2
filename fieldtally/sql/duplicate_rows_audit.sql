SELECT table_name, n_rows, distinct_rows, n_rows - distinct_rows AS repeated_copies, repeated_keys FROM (
SELECT 'observations' AS table_name, (SELECT count(*) FROM observations) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT obs_id FROM (SELECT DISTINCT * FROM observations) GROUP BY obs_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'checklists' AS table_name, (SELECT count(*) FROM checklists) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM checklists)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT sub_id FROM (SELECT DISTINCT * FROM checklists) GROUP BY sub_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'block_effort' AS table_name, (SELECT count(*) FROM block_effort) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM block_effort)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT block FROM (SELECT DISTINCT * FROM block_effort) GROUP BY block HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'participants' AS table_name, (SELECT count(*) FROM participants) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM participants)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT name FROM (SELECT DISTINCT * FROM participants) GROUP BY name HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'priority_blocks' AS table_name, (SELECT count(*) FROM priority_blocks) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM priority_blocks)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT atlas_block FROM (SELECT DISTINCT * FROM priority_blocks) GROUP BY atlas_block HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'priority_species' AS table_name, (SELECT count(*) FROM priority_species) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM priority_species)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT common_name FROM (SELECT DISTINCT * FROM priority_species) GROUP BY common_name HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'code_map' AS table_name, (SELECT count(*) FROM code_map) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM code_map)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT PUBLIC FROM (SELECT DISTINCT * FROM code_map) GROUP BY PUBLIC HAVING count(*) > 1)) AS repeated_keys)
