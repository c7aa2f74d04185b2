WITH
-- @event_table
, per_user AS (
  SELECT block, user_id, count(DISTINCT sub_id) AS checklists
  FROM E WHERE sub_id IS NOT NULL AND priority = 'yes'
  GROUP BY block, user_id
)
SELECT block, user_id, checklists, rk AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY block ORDER BY checklists DESC) AS rk FROM per_user)
WHERE rk <= 3
