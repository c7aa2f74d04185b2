WITH
-- @event_table
, f AS (SELECT * FROM E WHERE _first AND sub_id IS NOT NULL),
t AS (
  SELECT proj_id,
    coalesce(nocturnal = 1, false) AS nocturnal,
    coalesce(priority = 'yes', false) AS priority_block,
    coalesce(proj_id = 'EBIRD_ATL_ME'
             OR (proj_id IN ('EBIRD_ATL_NY', 'EBIRD_ATL_MD_DC', 'EBIRD_ATL_NC') AND all_obs_reported = 1),
             false) AS eligible_project,
    coalesce(block_effort <= 20, false) AS low_effort,
    block_effort IS NULL AS no_effort,
    coalesce(duration_hrs >= 0.83, false) AS long_enough
  FROM f
),
c AS (
  SELECT 'Nocturnal Hours' AS contest, proj_id, count(*) AS candidates,
         count(*) FILTER (WHERE nocturnal AND priority_block AND eligible_project) AS eligible,
         count(*) FILTER (WHERE NOT nocturnal) AS f_nocturnal,
         count(*) FILTER (WHERE NOT priority_block) AS f_priority_block,
         count(*) FILTER (WHERE NOT eligible_project) AS f_eligible_project,
         NULL::BIGINT AS f_low_effort, NULL::BIGINT AS f_no_effort, NULL::BIGINT AS f_long_enough
  FROM t GROUP BY proj_id
  UNION ALL
  SELECT 'Low Effort Blocks', proj_id, count(*),
         count(*) FILTER (WHERE low_effort AND long_enough AND priority_block AND eligible_project),
         NULL, count(*) FILTER (WHERE NOT priority_block), count(*) FILTER (WHERE NOT eligible_project),
         count(*) FILTER (WHERE NOT low_effort), NULL, count(*) FILTER (WHERE NOT long_enough)
  FROM t GROUP BY proj_id
  UNION ALL
  SELECT 'Zero Hr Blocks', proj_id, count(*),
         count(*) FILTER (WHERE no_effort AND long_enough AND priority_block AND eligible_project),
         NULL, count(*) FILTER (WHERE NOT priority_block), count(*) FILTER (WHERE NOT eligible_project),
         NULL, count(*) FILTER (WHERE NOT no_effort), count(*) FILTER (WHERE NOT long_enough)
  FROM t GROUP BY proj_id
)
SELECT contest, proj_id, substr(test, 3) AS test, candidates, failing, eligible FROM (
  UNPIVOT c ON f_nocturnal, f_priority_block, f_eligible_project, f_low_effort, f_no_effort, f_long_enough
  INTO NAME test VALUE failing)
