WITH o AS (
  SELECT replace(block, 'o', '') AS block, primary_com_name, category_code, obs_start, sub_id, user_id, c.PUBLIC AS code
  FROM observations LEFT JOIN code_map c ON breeding_code = c.INTERNAL
),
best AS (
  SELECT block, primary_com_name, max(category_code) FILTER (WHERE category_code IN ('C1', 'C2', 'C3', 'C4')) AS best_category,
         count(DISTINCT sub_id) AS checklists, count(DISTINCT user_id) AS users
  FROM o GROUP BY block, primary_com_name
)
SELECT b.block, b.primary_com_name, b.best_category, min(o.obs_start) AS first_reached,
       string_agg(DISTINCT o.code, ',' ORDER BY o.code) AS public_codes, b.checklists, b.users
FROM best b LEFT JOIN o ON o.category_code = b.best_category AND o.block IS NOT DISTINCT FROM b.block
  AND o.primary_com_name IS NOT DISTINCT FROM b.primary_com_name
GROUP BY b.block, b.primary_com_name, b.best_category, b.checklists, b.users
