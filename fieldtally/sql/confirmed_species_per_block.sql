WITH
-- @event_table
SELECT block, count(DISTINCT primary_com_name) AS confirmed_species, count(*) AS confirmed_rows,
       count(DISTINCT sub_id) AS checklists, count(DISTINCT user_id) AS users
FROM E WHERE category_code = 'C4' AND obs_id IS NOT NULL GROUP BY block
