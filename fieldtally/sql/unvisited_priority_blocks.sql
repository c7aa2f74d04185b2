WITH
-- @event_table
, pbs AS (SELECT DISTINCT state, replace(atlas_block, 'o', '') AS block FROM priority_blocks WHERE priority = 'yes'),
vis AS (SELECT DISTINCT block FROM E WHERE sub_id IS NOT NULL)
SELECT p.state, p.block, (SELECT max(block_effort) FROM dim_t d WHERE d.block = p.block) AS block_effort
FROM pbs p WHERE p.block NOT IN (SELECT block FROM vis WHERE block IS NOT NULL)
