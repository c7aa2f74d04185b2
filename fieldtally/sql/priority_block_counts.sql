WITH
-- @event_table
,
pbc AS (
  SELECT state, count(DISTINCT replace(atlas_block, 'o', '')) AS n_blocks
  FROM priority_blocks WHERE priority = 'yes' GROUP BY state
),
x1 AS (
  SELECT proj_id, coalesce(sum(CAST(duration_hrs AS DECIMAL(38, 18))), 0)
                  / count(DISTINCT coalesce(user_id, chr(0))) AS v, 'Nocturnal Hours' AS contest
  FROM E WHERE _first AND nocturnal = 1 AND priority = 'yes' AND all_obs_reported = 1 GROUP BY proj_id
),
x3 AS (
  SELECT c.proj_id, CAST(c.n AS DECIMAL(38, 18)) / b.n_blocks AS v, 'Confirmed Codes' AS contest
  FROM (SELECT proj_id, count(*) AS n FROM E
        WHERE category_code = 'C4' AND priority = 'yes' AND all_obs_reported = 1 GROUP BY proj_id) c
  LEFT JOIN (VALUES ('EBIRD_ATL_ME', 'Maine'), ('EBIRD_ATL_NY', 'New York'),
                    ('EBIRD_ATL_MD_DC', 'Maryland-DC'), ('EBIRD_ATL_NC', 'North Carolina')) m(proj_id, state)
    ON c.proj_id = m.proj_id
  LEFT JOIN pbc b ON m.state = b.state
),
x4 AS (
  SELECT proj_id, CAST(count(*) AS DECIMAL(38, 18)) / count(DISTINCT coalesce(user_id, chr(0))) AS v,
         'Atlas Checklists' AS contest
  FROM (SELECT *, row_number() OVER (PARTITION BY sub_id
                  ORDER BY _origin, obs_id NULLS FIRST, _be NULLS FIRST, _pb NULLS FIRST, _cl NULLS FIRST) AS rn
        FROM E WHERE (category_code IN ('C2', 'C3', 'C4') OR nocturnal = 1) AND all_obs_reported = 1)
  WHERE rn = 1 GROUP BY proj_id
),
metrics AS (SELECT * FROM x1 UNION ALL SELECT * FROM x3 UNION ALL SELECT * FROM x4),
points_t AS (
  SELECT proj_id, contest, CAST(v AS DOUBLE) AS challenge_value, rk AS rank,
         CASE rk WHEN 1 THEN 23.0 WHEN 2 THEN 13.0 WHEN 3 THEN 7.0 ELSE 0.0 END AS points
  FROM (SELECT *, CAST(rank() OVER (PARTITION BY contest
              ORDER BY v IS NULL, v DESC, CASE WHEN v IS NULL THEN proj_id END) AS BIGINT) AS rk FROM metrics)
)
SELECT state, n_blocks FROM pbc
