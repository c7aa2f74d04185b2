WITH
-- @event_table
SELECT kind, count(*) AS n_rows, count(DISTINCT sub_id) AS n_checklists,
       count(DISTINCT coalesce(block, chr(0))) AS n_blocks
FROM (SELECT *, CASE WHEN obs_id IS NOT NULL THEN 'observation'
                     WHEN sub_id IS NULL THEN 'block_only' ELSE 'checklist_only' END AS kind FROM E)
GROUP BY kind
