WITH raw AS (
  SELECT block AS raw FROM observations UNION SELECT block FROM block_effort
  UNION SELECT atlas_block FROM priority_blocks
),
ids AS (
  SELECT replace(raw, 'o', '') AS block, count(DISTINCT raw) AS raw_ids FROM raw
  WHERE raw IS NOT NULL GROUP BY 1 HAVING count(DISTINCT raw) >= 2
),
eff AS (
  SELECT replace(block, 'o', '') AS block, count(*) AS n, min(block_effort) AS mn, max(block_effort) AS mx
  FROM block_effort GROUP BY 1
)
SELECT ids.block, ids.raw_ids, coalesce(eff.n, 0) AS effort_rows, eff.mn AS min_effort, eff.mx AS max_effort
FROM ids LEFT JOIN eff ON ids.block = eff.block
