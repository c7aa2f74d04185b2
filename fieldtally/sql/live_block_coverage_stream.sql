WITH pb AS (
  SELECT DISTINCT state, replace(atlas_block, 'o', '') AS block FROM priority_blocks WHERE priority = 'yes'
)
SELECT pb.state, pb.block, min(o.obs_start) AS first_start, count(DISTINCT o.sub_id) AS checklists,
       count(DISTINCT o.user_id) AS users, max(o.loaded_at) AS last_loaded
FROM observations o JOIN pb ON replace(o.block, 'o', '') = pb.block
GROUP BY pb.state, pb.block
