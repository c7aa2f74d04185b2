-- The event table, stated step by step as full joins with NULL matching NULL.
-- Helper columns: _origin (0 observation, 1 block-only, 2 checklist-only),
-- _be/_pb/_cl file positions, and _first (first row of each sub_id in table order).
obs_t AS (
  SELECT o.obs_id, o.sub_id, o.user_id, o.proj_id, replace(o.block, 'o', '') AS block,
         o.primary_com_name, o.breeding_code, o.category_code, o.how_many, o.duration_hrs,
         o.nocturnal, o.all_obs_reported, o.obs_start, o.loaded_at, c.PUBLIC
  FROM observations o LEFT JOIN code_map c ON o.breeding_code IS NOT DISTINCT FROM c.INTERNAL
),
pb_t AS (
  SELECT atlas_block, state, priority, min(rn) AS _pb
  FROM (SELECT replace(atlas_block, 'o', '') AS atlas_block, state, priority,
               row_number() OVER () AS rn FROM priority_blocks)
  GROUP BY atlas_block, state, priority
),
be_t AS (
  SELECT block, block_effort, min(rn) AS _be
  FROM (SELECT replace(block, 'o', '') AS block, block_effort, row_number() OVER () AS rn
        FROM block_effort)
  GROUP BY block, block_effort
),
dim_t AS (
  SELECT DISTINCT coalesce(be_t.block, pb_t.atlas_block) AS block, be_t.block_effort,
         pb_t.state, pb_t.priority, be_t._be, pb_t._pb
  FROM be_t FULL JOIN pb_t ON be_t.block IS NOT DISTINCT FROM pb_t.atlas_block
),
dimp_t AS (
  SELECT block, block_effort, priority, min(_be) AS _be, min(_pb) AS _pb
  FROM dim_t GROUP BY block, block_effort, priority
),
step4 AS (
  SELECT DISTINCT o.obs_id, o.sub_id, o.user_id, o.proj_id, coalesce(o.block, d.block) AS block,
         o.primary_com_name, o.breeding_code, o.category_code, o.how_many, o.duration_hrs,
         o.nocturnal, o.all_obs_reported, o.obs_start, o.loaded_at, o.PUBLIC,
         d.block_effort, d.priority, d._be, d._pb,
         CASE WHEN o.obs_id IS NOT NULL OR o.sub_id IS NOT NULL THEN 0 ELSE 1 END AS _origin
  FROM obs_t o FULL JOIN dimp_t d ON o.block IS NOT DISTINCT FROM d.block
),
cl_t AS (
  SELECT sub_id, user_id, proj_id, block, duration_hrs, nocturnal, all_obs_reported, obs_start,
         group_id, trip_comments, min(rn) AS _cl
  FROM (SELECT *, row_number() OVER () AS rn FROM checklists)
  GROUP BY ALL
),
step5 AS (
  SELECT s.obs_id, coalesce(s.sub_id, c.sub_id) AS sub_id, coalesce(s.user_id, c.user_id) AS user_id,
         coalesce(s.proj_id, c.proj_id) AS proj_id, coalesce(s.block, c.block) AS block,
         s.primary_com_name, s.breeding_code, s.category_code, s.how_many,
         coalesce(s.duration_hrs, c.duration_hrs) AS duration_hrs,
         coalesce(s.nocturnal, c.nocturnal) AS nocturnal,
         coalesce(s.all_obs_reported, c.all_obs_reported) AS all_obs_reported,
         coalesce(s.obs_start, c.obs_start) AS obs_start, s.loaded_at, s.PUBLIC, s.block_effort,
         s.priority, c.group_id, c.trip_comments,
         coalesce(s._origin, 2) AS _origin, s._be, s._pb, c._cl
  FROM step4 s FULL JOIN cl_t c
    ON s.sub_id IS NOT DISTINCT FROM c.sub_id AND s.user_id IS NOT DISTINCT FROM c.user_id
   AND s.proj_id IS NOT DISTINCT FROM c.proj_id AND s.block IS NOT DISTINCT FROM c.block
   AND s.duration_hrs IS NOT DISTINCT FROM c.duration_hrs AND s.nocturnal IS NOT DISTINCT FROM c.nocturnal
   AND s.all_obs_reported IS NOT DISTINCT FROM c.all_obs_reported
   AND s.obs_start IS NOT DISTINCT FROM c.obs_start
),
E AS (
  SELECT *, row_number() OVER (PARTITION BY sub_id
            ORDER BY _origin, obs_id NULLS FIRST, _be NULLS FIRST, _pb NULLS FIRST, _cl NULLS FIRST) = 1 AS _first
  FROM (SELECT obs_id, sub_id, user_id, proj_id, block, primary_com_name, breeding_code, category_code,
               how_many, duration_hrs, nocturnal, all_obs_reported, obs_start, loaded_at, PUBLIC,
               block_effort, priority, group_id, trip_comments,
               min(_origin) AS _origin, min(_be) AS _be, min(_pb) AS _pb, min(_cl) AS _cl
        FROM step5 GROUP BY ALL)
),
ok_t AS (
  SELECT * FROM E
  WHERE proj_id = 'EBIRD_ATL_ME'
     OR (proj_id IN ('EBIRD_ATL_NY', 'EBIRD_ATL_MD_DC', 'EBIRD_ATL_NC') AND all_obs_reported = 1)
)
