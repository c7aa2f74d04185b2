WITH
-- @event_table
,
-- @contest_pools
, base AS (
  SELECT user_id, proj_id, count(DISTINCT sub_id) AS checklists, count(obs_id) AS observation_rows
  FROM E WHERE sub_id IS NOT NULL GROUP BY user_id, proj_id
),
sc AS (
  SELECT user_id, proj_id,
    max(CASE WHEN contest = 'Nocturnal Hours' THEN v END) AS nh, max(CASE WHEN contest = 'Confirmed Codes' THEN v END) AS cr,
    max(CASE WHEN contest = 'Priority Species' THEN v END) AS ps, max(CASE WHEN contest = 'Low Effort Blocks' THEN v END) AS le,
    max(CASE WHEN contest = 'Zero Hr Blocks' THEN v END) AS zh, max(CASE WHEN contest = 'Atlas Checklists' THEN v END) AS cc
  FROM scores_t GROUP BY user_id, proj_id
),
tt AS (SELECT user_id, proj_id, count(DISTINCT contest) AS n FROM board_t GROUP BY user_id, proj_id)
SELECT b.user_id, b.proj_id, b.checklists, b.observation_rows,
  CAST(coalesce(sc.nh, 0) AS DOUBLE) AS nocturnal_hours, CAST(coalesce(sc.cr, 0) AS BIGINT) AS confirmed_rows,
  CAST(coalesce(sc.ps, 0) AS BIGINT) AS priority_species_rows, CAST(coalesce(sc.le, 0) AS BIGINT) AS low_effort_checklists,
  CAST(coalesce(sc.zh, 0) AS BIGINT) AS zero_hour_checklists, CAST(coalesce(sc.cc, 0) AS BIGINT) AS coded_checklists,
  b.user_id IN (SELECT user_id FROM new_t) AS newcomer, coalesce(tt.n, 0) AS top_ten_contests
FROM base b
LEFT JOIN sc ON b.user_id IS NOT DISTINCT FROM sc.user_id AND b.proj_id IS NOT DISTINCT FROM sc.proj_id
LEFT JOIN tt ON b.user_id IS NOT DISTINCT FROM tt.user_id AND b.proj_id IS NOT DISTINCT FROM tt.proj_id
