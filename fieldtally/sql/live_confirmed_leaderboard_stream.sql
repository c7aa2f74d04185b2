WITH pb AS (
  SELECT DISTINCT replace(atlas_block, 'o', '') AS b FROM priority_blocks WHERE priority = 'yes'
),
s AS (
  SELECT user_id, proj_id, CAST(count(DISTINCT obs_id) AS DOUBLE) AS v FROM observations
  WHERE category_code = 'C4' AND replace(block, 'o', '') IN (SELECT b FROM pb)
    AND (proj_id = 'EBIRD_ATL_ME'
         OR (proj_id IN ('EBIRD_ATL_NY', 'EBIRD_ATL_MD_DC', 'EBIRD_ATL_NC') AND all_obs_reported = 1))
  GROUP BY user_id, proj_id
)
SELECT user_id, proj_id, v AS challenge_value, 'Confirmed Codes' AS contest FROM (
  SELECT *, rank() OVER (PARTITION BY proj_id ORDER BY v DESC) AS rk FROM s) WHERE rk <= 10
