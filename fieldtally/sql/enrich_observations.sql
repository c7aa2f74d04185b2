WITH
-- @event_table
SELECT obs_id, sub_id, user_id, proj_id, block, primary_com_name, breeding_code, category_code, how_many, duration_hrs, nocturnal, all_obs_reported, obs_start, loaded_at, PUBLIC, block_effort, priority FROM (SELECT DISTINCT * EXCLUDE (_be, _pb, _origin) FROM step4)
