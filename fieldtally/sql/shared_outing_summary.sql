WITH c AS (SELECT DISTINCT * FROM checklists WHERE group_id IS NOT NULL),
g AS (
  SELECT group_id, count(DISTINCT sub_id) AS checklists, count(DISTINCT user_id) AS users,
         count(DISTINCT proj_id) AS projects, max(duration_hrs) AS max_duration_hrs
  FROM c GROUP BY group_id
),
s AS (
  SELECT c.group_id, count(DISTINCT o.primary_com_name) AS species
  FROM c JOIN observations o ON o.sub_id = c.sub_id GROUP BY c.group_id
)
SELECT g.*, coalesce(s.species, 0) AS species FROM g LEFT JOIN s ON g.group_id = s.group_id
