-- The seven contest pools over E (requires the event-table CTEs).
new_t AS (
  SELECT name, email, user_id, project_code, first_ts, latest_ts FROM (
    SELECT *,
      try_strptime(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3) || '-' ||
                   lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1), 2, '0') || '-' ||
                   lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2), 2, '0') || ' ' ||
                   lpad(regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4), 2, '0') || ':' ||
                   regexp_extract(first_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5),
                   '%Y-%m-%d %H:%M') AS first_ts,
      try_strptime(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3) || '-' ||
                   lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1), 2, '0') || '-' ||
                   lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2), 2, '0') || ' ' ||
                   lpad(regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4), 2, '0') || ':' ||
                   regexp_extract(latest_list, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5),
                   '%Y-%m-%d %H:%M') AS latest_ts
    FROM participants)
  WHERE first_ts > TIMESTAMP '2021-06-25 17:59:59' AND latest_ts < TIMESTAMP '2021-06-28 00:00:00'
),
species_t AS (
  SELECT DISTINCT p.proj_id, n.name FROM
    (VALUES ('EBIRD_ATL_NY'), ('EBIRD_ATL_ME')) p(proj_id),
    (VALUES ('Upland Sandpiper'), ('Northern Bobwhite'), ('Northern Harrier'), ('American Kestrel'),
            ('Barn Owl'), ('Short-eared Owl'), ('Horned Lark'), ('Sedge Wren'), ('Eastern Bluebird'),
            ('Loggerhead Shrike'), ('Clay-colored Sparrow'), ('Vesper Sparrow'), ('Savannah Sparrow'),
            ('Grasshopper Sparrow'), ('Henslow’s Sparrow'), ('Dickcissel'), ('Bobolink'),
            ('Eastern Meadowlark')) n(name)
  UNION
  SELECT DISTINCT 'EBIRD_ATL_MD_DC', common_name FROM priority_species
),
p_nocturnal AS (SELECT * FROM ok_t WHERE _first AND nocturnal = 1 AND priority = 'yes'),
p_confirmed AS (SELECT * FROM ok_t WHERE category_code = 'C4' AND priority = 'yes'),
p_species AS (
  SELECT * FROM ok_t WHERE category_code = 'C4'
    AND EXISTS (SELECT 1 FROM species_t s
                WHERE s.proj_id = ok_t.proj_id AND s.name = ok_t.primary_com_name)
),
p_low AS (SELECT * FROM ok_t WHERE _first AND block_effort <= 20 AND duration_hrs >= 0.83 AND priority = 'yes'),
p_zero AS (SELECT * FROM ok_t WHERE _first AND block_effort IS NULL AND duration_hrs >= 0.83 AND priority = 'yes'),
p_coded AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id
              ORDER BY _origin, obs_id NULLS FIRST, _be NULLS FIRST, _pb NULLS FIRST, _cl NULLS FIRST) AS _rn
    FROM E WHERE category_code IN ('C2', 'C3', 'C4') OR nocturnal = 1)
  WHERE _rn = 1 AND (proj_id = 'EBIRD_ATL_ME'
     OR (proj_id IN ('EBIRD_ATL_NY', 'EBIRD_ATL_MD_DC', 'EBIRD_ATL_NC') AND all_obs_reported = 1))
),
p_new AS (SELECT * FROM E WHERE user_id IN (SELECT user_id FROM new_t)),
all_pools AS (
  SELECT 'Nocturnal Hours' AS contest, * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_nocturnal)
  UNION ALL SELECT 'Confirmed Codes', * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_confirmed)
  UNION ALL SELECT 'Priority Species', * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_species)
  UNION ALL SELECT 'Low Effort Blocks', * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_low)
  UNION ALL SELECT 'Zero Hr Blocks', * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_zero)
  UNION ALL SELECT 'Atlas Checklists', * EXCLUDE (_rn) FROM p_coded
  UNION ALL SELECT 'New Atlaser', * EXCLUDE (_rn) FROM (SELECT *, 0 AS _rn FROM p_new)
),
scores_t AS (
  SELECT contest, user_id, proj_id,
         CASE WHEN contest = 'Nocturnal Hours'
              THEN coalesce(sum(CAST(duration_hrs AS DECIMAL(38, 18))), 0)
              ELSE CAST(count(*) AS DECIMAL(38, 18)) END AS v
  FROM all_pools WHERE contest <> 'New Atlaser' GROUP BY contest, user_id, proj_id
),
board_t AS (
  SELECT user_id, proj_id, CAST(v AS DOUBLE) AS challenge_value, contest FROM (
    SELECT *, rank() OVER (PARTITION BY contest, proj_id ORDER BY v DESC) AS rk FROM scores_t)
  WHERE rk <= 10
)
