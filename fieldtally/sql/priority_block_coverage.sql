WITH
-- @event_table
, pbs AS (SELECT DISTINCT state, replace(atlas_block, 'o', '') AS block FROM priority_blocks WHERE priority = 'yes'),
vis AS (SELECT DISTINCT block FROM E WHERE sub_id IS NOT NULL)
SELECT state, count(*) AS n_blocks,
  count(*) FILTER (WHERE block IN (SELECT block FROM vis)) AS visited,
  count(*) FILTER (WHERE block IN (SELECT block FROM vis)) / count(*) AS share
FROM pbs GROUP BY state
