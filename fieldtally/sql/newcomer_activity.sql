WITH
-- @event_table
,
-- @contest_pools
, u AS (SELECT DISTINCT user_id FROM new_t),
a AS (
  SELECT user_id, count(*) AS tickets, count(DISTINCT sub_id) AS checklists,
         count(DISTINCT primary_com_name) AS species, count(DISTINCT proj_id) AS projects
  FROM p_new GROUP BY user_id
)
SELECT u.user_id, coalesce(a.tickets, 0) AS tickets, coalesce(a.checklists, 0) AS checklists,
       coalesce(a.species, 0) AS species, coalesce(a.projects, 0) AS projects
FROM u LEFT JOIN a ON u.user_id = a.user_id
