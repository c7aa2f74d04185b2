WITH
-- @event_table
,
-- @contest_pools
, f AS (
  SELECT sub_id,
    bool_or(contest = 'Nocturnal Hours') AS nocturnal, bool_or(contest = 'Confirmed Codes') AS confirmed,
    bool_or(contest = 'Priority Species') AS priority_species, bool_or(contest = 'Low Effort Blocks') AS low_effort,
    bool_or(contest = 'Zero Hr Blocks') AS zero_hour, bool_or(contest = 'Atlas Checklists') AS coded,
    bool_or(contest = 'New Atlaser') AS newcomer
  FROM all_pools WHERE sub_id IS NOT NULL GROUP BY sub_id
)
SELECT e.sub_id, e.user_id, e.proj_id,
  coalesce(f.nocturnal, false) AS nocturnal, coalesce(f.confirmed, false) AS confirmed,
  coalesce(f.priority_species, false) AS priority_species, coalesce(f.low_effort, false) AS low_effort,
  coalesce(f.zero_hour, false) AS zero_hour, coalesce(f.coded, false) AS coded,
  coalesce(f.newcomer, false) AS newcomer,
  CAST(coalesce(f.nocturnal, false) AS INT) + CAST(coalesce(f.confirmed, false) AS INT)
  + CAST(coalesce(f.priority_species, false) AS INT) + CAST(coalesce(f.low_effort, false) AS INT)
  + CAST(coalesce(f.zero_hour, false) AS INT) + CAST(coalesce(f.coded, false) AS INT)
  + CAST(coalesce(f.newcomer, false) AS INT) AS n_contests
FROM E e LEFT JOIN f ON e.sub_id = f.sub_id
WHERE e._first AND e.sub_id IS NOT NULL
