WITH
-- @event_table
SELECT block, count(*) AS checklists,
  CAST(coalesce(sum(CAST(duration_hrs AS DECIMAL(38, 18))), 0) AS DOUBLE) AS hours,
  CAST(coalesce(sum(CASE WHEN nocturnal = 1 THEN CAST(duration_hrs AS DECIMAL(38, 18)) END), 0) AS DOUBLE) AS nocturnal_hours,
  count(DISTINCT user_id) AS users
FROM E WHERE _first AND sub_id IS NOT NULL GROUP BY block
