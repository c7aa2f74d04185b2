SELECT source, raw_block, replace(raw_block, 'o', '') AS block, count(*) AS n_rows FROM (
  SELECT 'observations' AS source, block AS raw_block FROM observations
  UNION ALL SELECT 'block_effort', block FROM block_effort
  UNION ALL SELECT 'priority_blocks', atlas_block FROM priority_blocks)
GROUP BY source, raw_block
